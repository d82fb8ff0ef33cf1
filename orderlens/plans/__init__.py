"""Query plans: each builds a DataFrame from the raw extracts.

Every plan module offers functions over DataFrames (for composition and tests)
and ``*_job(spark, source_dir, ...)`` functions that read the extracts stored in
``source_dir`` and return the result DataFrame.
"""

import datetime as dt

# The shop extracts are taken at the end of this day; it is the default
# reference date (``as_of``) for recency, tenure and future-date checks.
EXTRACT_DATE = dt.date(2026, 6, 30)
