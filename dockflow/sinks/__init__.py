"""Table writers: hour files, day partitions, incremental overwrites, appends."""
