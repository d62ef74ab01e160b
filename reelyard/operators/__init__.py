"""Generic distributed operators, independent of the store and episode domains."""
