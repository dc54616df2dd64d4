"""Dashboard tables, with one module per topic.

Each module defines the topic's plan (a function from input DataFrames to a DataFrame covering every region or area),
the ``Sheet`` layouts derived from it, and a job ``(spark, input_dir, output_dir=None)`` to publish each sheet.
"""
