"""Complete jobs over the project tables, each a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` is the folder holding the input tables (``sensor_readings``,
``sensor_lines``, ``sensor_messages``, ``word_lines``, ``sensor_sink``, one
Parquet file each).  The returned DataFrame is lazy; writing it (to a table, a
topic, a quarantine) is the job of ``streamkeel.sinks`` and ``streamkeel.streaming``.
"""
