"""Ready-made jobs over a folder of tables: each takes ``(spark, tables_dir)``.

``history`` runs the analytics over the stored tick history, ``feed`` decodes
the landed feed lines, ``backfill`` writes whole-backlog results and
``timer`` replays the original wall-clock schedule.
"""
