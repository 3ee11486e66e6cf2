"""Speed regression and congestion classification on typed pings (Spark MLlib).

Every stage (category indexes, scaling, model) is fitted on training rows
only, and saved together as one artifact so that batch and stream scoring
apply exactly the same transformation.
"""
