"""Column expressions shared by the jobs: FQANs, durations, times, numbers, XML."""
