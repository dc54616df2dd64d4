"""Jobs that write output: dashboard runs, loads, merges and exports.

Each takes ``(spark, input_dir, output_dir=None)``.
"""
