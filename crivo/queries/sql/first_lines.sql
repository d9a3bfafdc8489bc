SELECT * FROM catalog QUALIFY line_no = min(line_no) OVER (PARTITION BY schema_name, table_name, exported_at)
