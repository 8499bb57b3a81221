"""Multi-step jobs: mart builds and refreshes, incremental arrivals, history replays."""
