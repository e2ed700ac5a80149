"""DataFrame operators. They take column names as arguments and are independent of file I/O."""
