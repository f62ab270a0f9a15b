"""The star schema warehouse: its six tables, their constraints, and utilities to read and validate them."""
