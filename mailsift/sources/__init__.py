"""I/O for tables, CSV exports, report files and the shared working directory."""
