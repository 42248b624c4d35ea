"""Parameters the jobs use when the caller gives none.

Builds take their load time as a parameter rather than reading the clock,
so a rebuild is reproducible; these are the values of the standing report
build. Everything here can be overridden per call.
"""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

# Load time stamped on bronze, silver and activities by the report build.
REPORT_LOADED_AT = dt.datetime(2026, 11, 20, 0, 0, 0, tzinfo=UTC)
# "Today" for the trailing trend window.
REPORT_AS_OF = dt.date(2026, 11, 15)
TREND_MONTHS_BACK = 24
FORECAST_MONTHS = 3
TOP_LIMIT = 10

# First build of an incremental refresh: RAW loaded before this moment,
# stamped with its own load time.
INCREMENTAL_CUTOFF = dt.datetime(2026, 10, 17, 0, 0, 0, tzinfo=UTC)
INCREMENTAL_FIRST_LOADED_AT = dt.datetime(2026, 10, 18, 0, 0, 0, tzinfo=UTC)

# Load time of batches appended to RAW by the load job.
LOAD_INGESTED_AT = dt.datetime(2026, 11, 20, 0, 0, 0, tzinfo=UTC)

# Scheduled run: load time of the new run's rows, then the model refresh.
SCHEDULED_INGESTED_AT = dt.datetime(2026, 11, 21, 0, 0, 0, tzinfo=UTC)
SCHEDULED_LOADED_AT = dt.datetime(2026, 11, 21, 6, 0, 0, tzinfo=UTC)

# Landing: page size of the source API and the bucket batches land in.
PAGE_SIZE = 100
LANDING_BUCKET = "landing-zone-a1"
LANDING_PREFIX = "registry/raw"

# Compaction bound on rows per compacted file.
COMPACT_MAX_ROWS = 100_000

# Search export cap.
EXPORT_LIMIT = 50_000
