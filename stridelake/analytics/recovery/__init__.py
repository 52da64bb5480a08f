"""Sleep and recovery, and how they respond to training.

An athlete has at most one sleep record per date, so per-athlete window partitions over nightly and
daily rows are bounded by the number of calendar days.
"""
