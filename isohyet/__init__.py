"""isohyet: versioned hourly weather forecasts as Spark DataFrame jobs.

Raw forecast payloads (one JSON body per city per fetch run) are unnested into typed
hourly rows, summarised per local day, resolved to the newest version of each hour or
day, checked, and published. See ``README.md`` for the job list.
"""
