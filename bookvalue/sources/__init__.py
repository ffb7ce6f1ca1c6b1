"""Schema definitions and I/O helpers for tables, files and JSON documents."""
