"""Reusable DataFrame operators.

* ``cleaning``    - projection with renames, dropping incomplete rows, zero-filling measures, text
                    normalisation, date parsing, date-and-time combination, hour extraction
* ``relational``  - distinct dimensions, one row per key, size-checked star joins, top-k, Spark SQL
                    over DataFrames bound as parameters
* ``profiling``   - column profiles, numeric summaries, box-plot figures, duplicate counts
* ``quantiles``   - exact percentiles by distributed bracket refinement
* ``timeseries``  - period totals, calendar-predecessor pairing, growth ranking, yearly baselines, day classes
* ``models``      - closed-form least squares and Gaussian class profiles
* ``sampling``    - Bernoulli and keyed (reproducible) samples, random and keyed train/test assignment
* ``ml``          - label indexing, model training and evaluation on MLlib
"""
