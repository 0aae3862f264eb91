"""External I/O: readers and writers for tables, files, HTTP and databases."""
