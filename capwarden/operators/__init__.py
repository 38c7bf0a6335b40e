"""Generic DataFrame operators: keys, de-duplication, profiling, checks and graphs."""
