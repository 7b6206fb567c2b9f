"""Ready-made queries. Each takes a session and an input folder, and returns a DataFrame.

They only wire tables to the operators, models and jobs that do the work. Those that store something use a new
warehouse in the cluster's shared folder. ``sql/`` states many of their results a second time, in plain SQL.
"""
