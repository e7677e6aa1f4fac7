"""I/O for tables, text files, exports, stored models and shared scratch space."""
