"""Whole runs: the jobs a site or the central server executes, composed from operators."""
