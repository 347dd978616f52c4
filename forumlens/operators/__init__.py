"""Lazy DataFrame operators, one module per area of the forum's analytics.

* :mod:`curation` - top tags, curated questions and answers, tagged corpus
* :mod:`response` - first good answers and response speed
* :mod:`engagement` - scores, counts and leader boards per tag
* :mod:`trends` - yearly, monthly and daily tag usage, trend lines
* :mod:`contribution` - posts per user, percentiles and cumulative shares
* :mod:`quality` - rule checks and quarantine of raw export rows
* :mod:`updates` - the change feed: latest post state and merges
* :mod:`sessions` - per-user activity sessions
"""
