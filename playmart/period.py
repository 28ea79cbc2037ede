"""The reporting period for the predefined queries.

Every job takes its dates as arguments. The ``queries`` modules pass these constants so that their
results do not depend on the run date.
"""

from datetime import date, datetime

LAUNCH_DAY = date(2024, 2, 5)
LAST_DAY = date(2024, 4, 7)
AS_OF = datetime(2024, 4, 8)
