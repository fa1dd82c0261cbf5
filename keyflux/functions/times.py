"""Device clock text to timestamps and back.

Devices write times as ``Y-M-D h:m:s.F``: a 12-hour hour field without an
AM/PM marker (12 stands for 0) and a last field that counts milliseconds,
so ``.0928`` is 928 ms and ``.5`` is 5 ms.  Fields are read leniently, the
way a lenient calendar does: every field may overflow and carries into the
next (second 61 adds a minute, ``.1500`` adds 1.5 s, day 30 of February
rolls into March).  Text after the millisecond field is ignored.

All arithmetic is on epoch milliseconds in UTC, so the session time zone
does not change results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Y-M-D h:m:s.F as digit fields at the start of the text.
DEVICE_TIME_PATTERN = r"\A[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+\.[0-9]+"

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60 * MS_PER_SECOND
MS_PER_HOUR = 60 * MS_PER_MINUTE
MS_PER_DAY = 24 * MS_PER_HOUR
# A timestamp counts microseconds in 64 bits.
MOST_MS = (2 ** 63 - 1) // 1000


def device_time_to_timestamp(text: Column) -> Column:
    """Timestamp of device time text, or null when the text does not start with ``Y-M-D h:m:s.F``."""
    fields = F.split(F.regexp_extract(text, DEVICE_TIME_PATTERN, 0), "[- :.]")
    y, mo, d, h, mi, s, ms = (F.get(fields, F.lit(i)).try_cast("bigint") for i in range(7))
    months = F.try_add(F.try_multiply(y, F.lit(12)), mo - 1)
    month_start = F.try_make_timestamp(
        F.floor(months / 12).try_cast("int"), (F.pmod(months, F.lit(12)) + 1).try_cast("int"),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    hours = F.when(h == 12, F.lit(0)).otherwise(h)
    offset = F.lit(0).cast("bigint")
    for part, unit in ((d - 1, MS_PER_DAY), (hours, MS_PER_HOUR), (mi, MS_PER_MINUTE),
                       (s, MS_PER_SECOND), (ms, 1)):
        offset = F.try_add(offset, F.try_multiply(part, F.lit(unit)))
    epoch_ms = F.try_add(F.unix_millis(month_start), offset)
    in_range = F.abs(epoch_ms) <= MOST_MS
    return F.when(in_range, F.timestamp_millis(epoch_ms))


def render_device_time(ts: Column) -> Column:
    """``yyyy-MM-dd hh:mm:ss.SSSS`` in UTC: 12-hour clock (0 shown as 12), milliseconds padded to four digits."""
    millis = F.unix_millis(ts)
    wall = F.timestamp_add("MILLISECOND", millis, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.concat(F.date_format(wall, "yyyy-MM-dd hh:mm:ss"), F.lit("."),
                    F.lpad(F.pmod(millis, F.lit(1000)).cast("string"), 4, "0"))
