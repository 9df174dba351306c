"""Default dates and user for queries. Jobs always require an explicit date."""

from datetime import date

PUBLISH_DATE = date(2019, 10, 15)
DAY_BEFORE_ROLLOVER = date(2019, 7, 31)
RELEASE_DATE = date(2021, 7, 31)
SNAPSHOT_DATE = date(2018, 7, 1)
TRAIN_BEFORE = date(2016, 1, 1)

FIRST_YEAR = 2011
LAST_YEAR = 2020

USER = "etl"
