"""Where data comes from and goes to: feed readers, landing CSV loads, layered storage."""
