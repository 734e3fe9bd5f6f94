"""Table operators over the observation log: staging, marts, windows and checks."""
