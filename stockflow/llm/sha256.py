"""SHA-256 over many messages at once, with hash states that can be stored and resumed.

The messages are runs of digests written as lowercase hex text. Such a digest
fills one 64-byte block of SHA-256 exactly, so the state before any of them is
eight 32-bit words and nothing else. ``hashlib`` keeps its states to itself.
"""

from __future__ import annotations

import math

import numpy as np

HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _root_bits(power: int, count: int) -> np.ndarray:
    """The first 32 bits behind the point of the square or cube roots of the first primes."""
    primes = [n for n in range(2, 320) if all(n % d for d in range(2, math.isqrt(n) + 1))][:count]
    bits = []
    for p in primes:
        scaled, root = p << 32 * power, 0
        for bit in reversed(range(36)):
            if (root | 1 << bit) ** power <= scaled:
                root |= 1 << bit
        bits.append(root & 0xFFFFFFFF)
    return np.array(bits, np.uint32)


START = _root_bits(2, 8)
CONSTANTS = _root_bits(3, 64)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x >> np.uint32(bits) | x << np.uint32(32 - bits)


def absorb(state: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The states (8, n) after one more block (16, n) of 32-bit words each."""
    words = list(block)
    for i in range(16, 64):
        x, y = words[i - 15], words[i - 2]
        words.append(
            words[i - 16] + (_turn(x, 7) ^ _turn(x, 18) ^ x >> np.uint32(3))
            + words[i - 7] + (_turn(y, 17) ^ _turn(y, 19) ^ y >> np.uint32(10))
        )
    a, b, c, d, e, f, g, h = state
    for constant, word in zip(CONSTANTS, words):
        up = h + (_turn(e, 6) ^ _turn(e, 11) ^ _turn(e, 25)) + (g ^ e & (f ^ g)) + constant + word
        down = (_turn(a, 2) ^ _turn(a, 13) ^ _turn(a, 22)) + (a & b | c & (a | b))
        a, b, c, d, e, f, g, h = up + down, a, b, c, d + up, e, f, g
    return state + np.stack([a, b, c, d, e, f, g, h])


def hex_text(digests: np.ndarray) -> np.ndarray:
    """Digests (n, 32) in bytes as their lowercase hex text (n, 64)."""
    return HEX[np.stack([digests >> 4, digests & 15], axis=-1).reshape(*digests.shape[:-1], 64)]


def as_block(digests: np.ndarray) -> np.ndarray:
    """The block (16, n) that each digest's hex text fills."""
    return hex_text(digests).view(">u4").astype(np.uint32).T


def finish(state: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The digests (n, 32) of messages that are over after so many whole ``blocks`` each."""
    end = np.zeros((16, state.shape[1]), np.uint32)
    end[0] = 1 << 31
    bits = blocks.astype(np.uint64) * np.uint64(512)
    end[14], end[15] = bits >> np.uint64(32), bits & np.uint64(0xFFFFFFFF)
    return np.ascontiguousarray(absorb(state, end).T).astype(">u4").view(np.uint8)


def fresh(count: int) -> np.ndarray:
    """The states (8, count) before any block."""
    return np.repeat(START[:, None], count, axis=1)
