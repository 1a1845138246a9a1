"""Domain operators: functions from DataFrames to DataFrames.

``weblog`` and ``weblog_reports`` parse access logs and report on usage;
``ingest`` writes validated logs and daily billing; ``league`` and ``clubs``
read league and club files; ``corpus`` and ``search`` work on text;
``graph`` ranks linked pages; ``numbers`` factorises integers; ``training``
reads workout records; ``models`` trains and applies Spark ML models.
"""
