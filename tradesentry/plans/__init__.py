"""Jobs: functions of ``(spark, tables_dir)`` composing the operators, and reference SQL for checking them."""
