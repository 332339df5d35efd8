"""tradesentry: find unusual customer activity in the request logs of trading systems.

The library turns the JSON request logs of four trading systems (kcbp, fuyi, jh
and ruizhi) into one typed ``requests`` table and runs detectors over it: bursts
within a second, activity in suspect hours, high request rates per 30-second
window, and customers that use too many client addresses or servers in a day.
Every operator maps a DataFrame to a DataFrame, so the same code serves batch
replays and Structured Streaming.
"""

import sys

from pyspark import cloudpickle

# The few steps that run in Python workers (per-partition summaries, HTTP
# delivery, store writers) are shipped to the executors by value, so the
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "defaults"]
