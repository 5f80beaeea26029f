-- Every archived line with its cells, whether its file's header is right, and what is wrong with it.
WITH layouts(feed, header, kinds, key_cells) AS (
    -- One letter per column: time, string, int, float, date or boolean. The key columns come first.
    VALUES
        ('telemetry',
         'timestamp,factory_id,line_id,shift,product_id,order_id,planned_qty,produced_qty,scrap_qty,defects_count,'
         || 'defect_type,cycle_time_s,oee,availability,performance,quality,machine_state,downtime_reason,'
         || 'maintenance_type,maintenance_due_date,vibration_mm_s,temperature_c,pressure_bar,energy_kwh,'
         || 'operator_id,workorder_status',
         'tsssssiiiisfffffsssdffffss', 3),
        ('maintenance',
         'event_id,factory_id,line_id,maintenance_type,reason,start_time,end_time,downtime_min,technician_id,'
         || 'parts_used,cost_eur,outcome,next_due_date',
         'sssssttissfsd', 1),
        ('roster',
         'operator_id,name,factory_id,primary_line,primary_shift,skill_level,certifications,team,hire_date,'
         || 'overtime_eligible,hourly_rate_eur,reliability_score',
         'ssssssssdbff', 1)
),
archived AS (
    SELECT 'telemetry' AS feed, * FROM telemetry_csv
    UNION ALL SELECT 'maintenance', * FROM maintenance_csv
    UNION ALL SELECT 'roster', * FROM roster_csv
),
split AS (
    SELECT *,
        bool_or(line_no = 1 AND raw_line = header) OVER (PARTITION BY feed, source_file) AS header_ok,
        [nullif(trim(cell[2:], '"'), '') FOR cell IN regexp_extract_all(',' || raw_line, ',("[^"]*"|[^,]*)')] AS texts
    FROM archived JOIN layouts USING (feed)
),
checked AS (
    SELECT *,
        [CASE WHEN CASE kinds[place]
            WHEN 's' THEN true
            WHEN 'b' THEN lower(cell) IN ('true', 'false')
            WHEN 'f' THEN regexp_full_match(cell, '-?\d+(\.\d+)?')
            WHEN 'i' THEN regexp_full_match(cell, '-?\d+') AND try_cast(cell AS INTEGER) IS NOT NULL
            WHEN 'd' THEN strftime(try_cast(cell AS DATE), '%Y-%m-%d') = cell
            WHEN 't' THEN strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = cell
        END THEN cell END FOR cell, place IN texts] AS cells
    FROM split
)
SELECT feed, source_file, raw_line, header_ok, cells,
    line_no <> 1 AND raw_line <> '' AS is_data,
    CASE
        WHEN len(texts) <> length(kinds) THEN 'cell_count'
        WHEN list_count(cells) <> list_count(texts) THEN 'bad_cell'
        WHEN list_count(cells[:key_cells]) <> key_cells THEN 'null_key'
    END AS defect
FROM checked
