"""Names and fixed values shared by every job.

The eight measures keep the order of the weather-file format, and that order fixes the layout
of a daily profile: index ``24 * v + h`` holds measure ``v`` at hour ``h``.
"""

# Profile measure codes, in profile order.
MEASURES = ("DBT", "DPT", "RH", "GHR", "DNR", "DHR", "WS", "WD")

# Column of each measure in the raw sensor feed, in the same order.
FEED_COLUMNS = ("dbt", "dpt", "rh", "ghr", "dnr", "dhr", "ws", "wd")

# 0-based field of each measure in a weather-file data row, in the same order.
EPW_FIELDS = (6, 7, 8, 13, 14, 15, 21, 20)

HOURS = 24
DAYS = 365
PROFILE_WIDTH = len(MEASURES) * HOURS + 2  # 192 hourly values, then month and day of month

# A sensor-year series is keyed by these columns.
SERIES_KEYS = ("sensor_id", "obs_year")

# Clustering methods, in report order, with their rank.
METHODS = ("kMeans", "GMM", "HAC")
METHOD_RANK = {"kMeans": 1, "GMM": 2, "HAC": 3}

# Defaults of the analysis.
CANDIDATE_KS = (2, 3, 4, 5)
VARIANCE_SHARE = 0.95
N_INIT = 10
SEED = 42
THRESHOLD_DAYS = 3

MONTH_ABBR = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Continuity statuses and the suffix for clusters with extreme months.
STATUS_INSUFFICIENT = "Discontinuous / Insufficient Core Baseline Data"
STATUS_SINGLE = "Continuous Seasonal Continuity (Single Month Spanned)"
STATUS_BLOCK = "Continuous Seasonal Continuity Block"
STATUS_TRANS = "Trans-seasonal / Discontinuous Block"
EXTREME_SUFFIX = " (with Extreme Event Days)"
