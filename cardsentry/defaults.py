"""Default business dates for the `queries` modules."""

from datetime import datetime

RUN_TIME = datetime(2024, 3, 2, 23, 57)
AS_OF_TIME = datetime(2024, 2, 15)
