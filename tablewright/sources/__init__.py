"""Reading inputs: stored tables of a data folder, declared sources and CSV
files held as line tables."""
