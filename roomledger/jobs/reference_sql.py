"""Reference SQL (DuckDB dialect) for the jobs over stored tables.

Each constant states, in plain SQL over views named like the tables, what a job
returns.  The tests run them in DuckDB and compare with the Spark jobs.  They
deliberately take the simple route -- overlaps are counted per expanded night,
distinct counts are real distinct counts -- so they also check the shortcuts the
Spark plans take.
"""

# Accepted inventory files (single-file pickup, every line valid), their typed
# lines, and the active snapshot (newest accepted pickup).
INVENTORY_CTES = r"""
inv_lines AS (
    SELECT DISTINCT ON (source_filename, pickup_at, line_no)
           source_filename, pickup_at, line_no, hotel_id, room_type_id, quantity
    FROM inventory_rows
),
inv_files AS (
    SELECT pickup_at, source_filename,
           count(*) OVER (PARTITION BY pickup_at) AS files_in_pickup
    FROM (SELECT DISTINCT pickup_at, source_filename FROM inv_lines)
),
inv_checked AS (
    SELECT *,
           coalesce(hotel_id IS NOT NULL
             AND regexp_matches(hotel_id, '^\s*[+-]?[0-9]+\s*$')
             AND try_cast(regexp_replace(hotel_id, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL
             AND room_type_id IS NOT NULL AND NOT regexp_matches(room_type_id, '^\s*$')
             AND quantity IS NOT NULL AND regexp_matches(quantity, '^ *[+-]?[0-9]+ *$')
             AND try_cast(trim(quantity) AS INTEGER) >= 0, false) AS ok
    FROM inv_lines
),
inv_rules AS (
    SELECT source_filename, pickup_at, count(*) AS lines,
           count(*) FILTER (WHERE NOT ok) AS bad_lines,
           min(line_no) FILTER (WHERE NOT ok) AS first_bad_line
    FROM inv_checked GROUP BY source_filename, pickup_at
),
inv_accepted AS (
    SELECT f.source_filename, f.pickup_at
    FROM inv_files f JOIN inv_rules r USING (source_filename, pickup_at)
    WHERE f.files_in_pickup = 1 AND r.bad_lines = 0 AND r.lines > 0
),
inv_typed AS (
    SELECT l.source_filename, l.pickup_at, l.line_no,
           CAST(regexp_replace(l.hotel_id, '^\s+|\s+$', '', 'g') AS INTEGER) AS hotel_id,
           l.room_type_id, CAST(trim(l.quantity) AS INTEGER) AS quantity
    FROM inv_lines l JOIN inv_accepted a USING (source_filename, pickup_at)
),
inv_active AS (
    SELECT * FROM inv_typed WHERE pickup_at = (SELECT max(pickup_at) FROM inv_typed)
),
inv_keys AS (SELECT DISTINCT hotel_id, room_type_id FROM inv_active),
capacity AS (SELECT count(quantity) AS room_count FROM inv_active)
"""

# Current version per reservation, its distinct stays, and every night.
NIGHTS_CTES = r"""
cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY hotel_id, reservation_id
                                     ORDER BY updated_at DESC, ingested_at DESC, reservation_hash DESC) AS rn
        FROM reservation_imports) WHERE rn = 1
),
segs AS (
    SELECT DISTINCT ON (s.hotel_id, s.reservation_id, s.reservation_hash, s.stay_date_hash)
           c.hotel_id, c.reservation_id, c.status, c.arrival_date, c.departure_date,
           s.start_date, s.end_date, s.room_type_id, s.room_type_name, s.number_of_adults,
           s.number_of_children, s.revenue_gross_amount, s.revenue_net_amount,
           s.fnb_gross_amount, s.fnb_net_amount, s.reservation_hash, s.stay_date_hash
    FROM reservation_stay_dates s
    JOIN cur c ON s.reservation_hash = c.reservation_hash AND s.hotel_id = c.hotel_id
              AND s.reservation_id = c.reservation_id
    ORDER BY s.hotel_id, s.reservation_id, s.reservation_hash, s.stay_date_hash, s.ingested_at DESC
),
all_nights AS (
    SELECT *, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS stay_night
    FROM segs WHERE start_date <= end_date
),
overlap_keys AS (
    SELECT DISTINCT hotel_id, reservation_id FROM all_nights
    GROUP BY hotel_id, reservation_id, stay_night HAVING count(*) > 1
),
facts AS (
    SELECT n.hotel_id, n.reservation_id, n.stay_night, n.status, n.arrival_date, n.departure_date,
           n.start_date, n.end_date, n.room_type_id, n.room_type_name, n.number_of_adults,
           n.number_of_children, n.revenue_gross_amount, n.revenue_net_amount,
           n.fnb_gross_amount, n.fnb_net_amount, n.reservation_hash,
           k.hotel_id IS NULL AS is_inventory_mismatched,
           lower(n.status) = 'cancelled' AS is_cancelled
    FROM all_nights n
    LEFT JOIN inv_keys k ON k.hotel_id = n.hotel_id AND k.room_type_id = n.room_type_id
    WHERE NOT EXISTS (SELECT 1 FROM overlap_keys o
                      WHERE o.hotel_id = n.hotel_id AND o.reservation_id = n.reservation_id)
),
eligible AS (SELECT * FROM facts WHERE NOT is_cancelled AND NOT is_inventory_mismatched),
daily AS (
    SELECT e.hotel_id, e.stay_night AS night_of_stay,
           count(DISTINCT e.reservation_id) AS occupied_rooms,
           CAST(sum(e.revenue_net_amount) AS DECIMAL(28,2)) AS total_net_revenue
    FROM eligible e GROUP BY e.hotel_id, e.stay_night
),
kpi AS (
    SELECT d.hotel_id, d.night_of_stay, d.occupied_rooms,
           CASE WHEN c.room_count > 0
                THEN round(CAST(d.occupied_rooms AS DOUBLE) / c.room_count * 100, 2) END AS occupancy_percentage,
           d.total_net_revenue,
           round(CAST(d.total_net_revenue AS DOUBLE) / d.occupied_rooms, 0) AS adr
    FROM daily d CROSS JOIN capacity c
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


READ_INVENTORY_CSV = _with(INVENTORY_CTES) + """
SELECT source_filename, pickup_at, line_no, hotel_id, room_type_id, quantity FROM inv_lines"""

INVENTORY_BATCH_GATE = _with(INVENTORY_CTES) + """
SELECT pickup_at, source_filename, files_in_pickup, files_in_pickup = 1 AS passes_gate FROM inv_files"""

VALIDATE_INVENTORY = _with(INVENTORY_CTES) + """
SELECT source_filename, pickup_at, lines, bad_lines, bad_lines = 0 AND lines > 0 AS is_valid,
       first_bad_line FROM inv_rules"""

INVENTORY_TYPED_ROWS = _with(INVENTORY_CTES) + """
SELECT source_filename, pickup_at, line_no, hotel_id, room_type_id, quantity,
       pickup_at = (SELECT max(pickup_at) FROM inv_typed) AS is_active FROM inv_typed"""

INVENTORY_SNAPSHOT_LOAD = _with(INVENTORY_CTES) + """
SELECT hotel_id, room_type_id, count(*) AS quantity_rows, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       max(source_filename) AS snapshot_file
FROM inv_active GROUP BY hotel_id, room_type_id"""

ROOM_CAPACITY = _with(INVENTORY_CTES) + """
SELECT count(quantity) AS room_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
FROM inv_active"""

LATEST_RESERVATION = _with(NIGHTS_CTES) + """
SELECT c.hotel_id, c.reservation_id, c.reservation_hash, c.status, c.arrival_date, c.departure_date,
       c.updated_at, v.versions
FROM cur c JOIN (SELECT hotel_id, reservation_id, count(DISTINCT reservation_hash) AS versions
                 FROM reservation_imports GROUP BY ALL) v USING (hotel_id, reservation_id)"""

DEDUPE_STAYS = """
SELECT reservation_hash, stay_date_hash, c.hotel_id, c.reservation_id, c.start_date, c.end_date,
       c.room_type_id, c.revenue_net_amount, copies
FROM (SELECT reservation_hash, stay_date_hash, count(*) AS copies,
             arg_max({'hotel_id': hotel_id, 'reservation_id': reservation_id, 'start_date': start_date,
                      'end_date': end_date, 'room_type_id': room_type_id,
                      'revenue_net_amount': revenue_net_amount},
                     (ingested_at, hotel_id, reservation_id)) AS c
      FROM reservation_stay_dates GROUP BY reservation_hash, stay_date_hash)"""

CURRENT_STAYS = _with(NIGHTS_CTES) + f"""
SELECT d.hotel_id, d.reservation_id, d.reservation_hash, stay_date_hash, start_date, end_date, room_type_id,
       revenue_net_amount
FROM ({DEDUPE_STAYS}) d JOIN cur ON cur.hotel_id = d.hotel_id AND cur.reservation_id = d.reservation_id
                                AND cur.reservation_hash = d.reservation_hash"""

FLAG_INVENTORY_MISMATCH = _with(INVENTORY_CTES) + f"""
SELECT s.reservation_hash, s.stay_date_hash, s.hotel_id, s.room_type_id, k.hotel_id IS NULL AS is_inventory_mismatched
FROM ({CURRENT_STAYS}) s LEFT JOIN inv_keys k ON k.hotel_id = s.hotel_id AND k.room_type_id = s.room_type_id"""

EXPAND_NIGHTS = _with(NIGHTS_CTES) + """
SELECT hotel_id, reservation_id, stay_date_hash, stay_night, room_type_id, revenue_net_amount FROM all_nights"""

FLAG_CANCELLED = _with(NIGHTS_CTES) + """
SELECT hotel_id, reservation_id, status, lower(status) = 'cancelled' AS is_cancelled FROM cur"""

OVERLAPPING_RESERVATIONS = _with(NIGHTS_CTES) + """
SELECT hotel_id, reservation_id, count(*) AS overlap_nights, min(stay_night) AS first_overlap_night
FROM (SELECT hotel_id, reservation_id, stay_night FROM all_nights
      GROUP BY ALL HAVING count(*) > 1) GROUP BY hotel_id, reservation_id"""

DROP_OVERLAPPING = _with(NIGHTS_CTES) + """
SELECT n.hotel_id, n.reservation_id, n.stay_night, n.room_type_id, n.revenue_net_amount
FROM all_nights n WHERE NOT EXISTS (SELECT 1 FROM overlap_keys o
                                    WHERE o.hotel_id = n.hotel_id AND o.reservation_id = n.reservation_id)"""

RESERVATION_NIGHTS = _with(INVENTORY_CTES, NIGHTS_CTES) + """
SELECT * FROM facts"""

KPI_ELIGIBLE_NIGHTS = _with(INVENTORY_CTES, NIGHTS_CTES) + """
SELECT hotel_id, reservation_id, stay_night, revenue_net_amount FROM eligible"""

OCCUPIED_ROOMS = _with(INVENTORY_CTES, NIGHTS_CTES) + """
SELECT hotel_id, night_of_stay AS stay_night, occupied_rooms FROM daily"""

NIGHTLY_NET_REVENUE = _with(INVENTORY_CTES, NIGHTS_CTES) + """
SELECT hotel_id, night_of_stay AS stay_night, total_net_revenue FROM daily"""

ATTACH_CAPACITY = _with(INVENTORY_CTES, NIGHTS_CTES) + """
SELECT d.hotel_id, d.night_of_stay AS stay_night, d.occupied_rooms, c.room_count AS capacity
FROM daily d CROSS JOIN capacity c"""

OCCUPANCY_PERCENTAGE = _with(INVENTORY_CTES, NIGHTS_CTES) + """
SELECT hotel_id, night_of_stay AS stay_night, occupancy_percentage FROM kpi"""

ADR = _with(INVENTORY_CTES, NIGHTS_CTES) + """
SELECT hotel_id, night_of_stay AS stay_night, adr FROM kpi"""

KPI_DAILY = _with(INVENTORY_CTES, NIGHTS_CTES) + """
SELECT * FROM kpi"""

ORDER_KPI = _with(INVENTORY_CTES, NIGHTS_CTES) + """
SELECT row_number() OVER (ORDER BY hotel_id, night_of_stay DESC) AS position, hotel_id, night_of_stay
FROM kpi"""

KPI_DAILY_BY_QUANTITY = _with(INVENTORY_CTES, NIGHTS_CTES) + """
SELECT k.hotel_id, k.night_of_stay, q.rooms AS capacity,
       CASE WHEN q.rooms > 0 THEN round(CAST(k.occupied_rooms AS DOUBLE) / q.rooms * 100, 2) END AS occupancy_percentage,
       k.total_net_revenue, k.adr
FROM kpi k LEFT JOIN (SELECT hotel_id, CASE WHEN sum(quantity) > 0 THEN CAST(sum(quantity) AS BIGINT) END AS rooms
                      FROM inv_active GROUP BY hotel_id) q USING (hotel_id)"""

# The busiest hotel (most stored stays; ties to the smaller id) and the span of
# its stays parameterise the single-hotel reports.
BUSIEST_HOTEL_CTE = """
busiest AS (
    SELECT hotel_id, min(start_date) AS span_start, max(end_date) AS span_end
    FROM reservation_stay_dates GROUP BY hotel_id
    ORDER BY count(*) DESC, hotel_id LIMIT 1
)"""

FILTER_HOTEL_RANGE = _with(INVENTORY_CTES, NIGHTS_CTES, BUSIEST_HOTEL_CTE) + """
SELECT k.hotel_id, k.night_of_stay, k.occupancy_percentage, k.total_net_revenue, k.adr
FROM kpi k JOIN busiest b ON k.hotel_id = b.hotel_id
WHERE k.night_of_stay BETWEEN b.span_start AND b.span_end"""

EXCLUDE_DATES = FILTER_HOTEL_RANGE + """
  AND k.night_of_stay NOT IN (b.span_start + 3, b.span_start + 10, DATE '1999-01-01')"""

KPI_REPORT = _with(INVENTORY_CTES, NIGHTS_CTES, BUSIEST_HOTEL_CTE) + """
SELECT row_number() OVER (ORDER BY k.night_of_stay DESC) AS position,
       k.hotel_id, k.night_of_stay, k.occupancy_percentage, k.total_net_revenue, k.adr
FROM kpi k JOIN busiest b ON k.hotel_id = b.hotel_id
WHERE k.night_of_stay BETWEEN b.span_start AND b.span_end
  AND k.night_of_stay NOT IN (b.span_start + 3, b.span_start + 10, DATE '1999-01-01')"""

VALID_REQUESTS_CTE = """
valid_requests AS (
    SELECT * FROM kpi_requests
    WHERE hotel_id IS NOT NULL AND start_date <= end_date AND upper(trim(export_type)) IN ('CSV', 'HTML')
)"""

KPI_REPORT_BATCH = _with(INVENTORY_CTES, NIGHTS_CTES, VALID_REQUESTS_CTE) + """
SELECT r.request_id, k.hotel_id, k.night_of_stay, k.occupancy_percentage, k.total_net_revenue, k.adr
FROM valid_requests r JOIN kpi k ON k.hotel_id = r.hotel_id
 AND k.night_of_stay BETWEEN r.start_date AND r.end_date
WHERE NOT coalesce(list_contains(r.exclude_dates, k.night_of_stay), false)"""

REPORT_NAME = _with(VALID_REQUESTS_CTE) + """
SELECT request_id, 'kpi_' || hotel_id || '_' || strftime(start_date, '%Y_%m_%d') || '_to_'
       || strftime(end_date, '%Y_%m_%d') || '.' || lower(upper(trim(export_type))) AS report_name
FROM valid_requests"""

KPI_REPORT_VARIANTS = _with(INVENTORY_CTES, NIGHTS_CTES, VALID_REQUESTS_CTE) + """
SELECT r.request_id, row_number() OVER (PARTITION BY r.request_id ORDER BY k.night_of_stay DESC) AS position,
       k.hotel_id, k.night_of_stay, k.occupancy_percentage, k.total_net_revenue, k.adr
FROM valid_requests r JOIN kpi k ON k.hotel_id = r.hotel_id
 AND k.night_of_stay BETWEEN r.start_date AND r.end_date
WHERE NOT coalesce(list_contains(r.exclude_dates, k.night_of_stay), false)"""

ROOM_TYPE_AVAILABILITY = _with(INVENTORY_CTES, NIGHTS_CTES) + """
SELECT e.hotel_id, e.room_type_id, e.stay_night, any_value(i.rooms) AS rooms,
       count(DISTINCT e.reservation_id) AS rooms_sold,
       any_value(i.rooms) - count(DISTINCT e.reservation_id) AS rooms_left
FROM eligible e JOIN (SELECT hotel_id, room_type_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS rooms
                      FROM inv_active GROUP BY ALL) i USING (hotel_id, room_type_id)
GROUP BY e.hotel_id, e.room_type_id, e.stay_night"""

KPI_RECONCILIATION = _with(INVENTORY_CTES, NIGHTS_CTES) + """
SELECT hotel_id, CAST(date_trunc('month', stay_night) AS DATE) AS month, outcome, count(*) AS room_nights,
       count(DISTINCT reservation_id) AS reservations, CAST(sum(revenue_net_amount) AS DECIMAL(28,2)) AS net_revenue
FROM (SELECT n.*, CASE WHEN (n.hotel_id, n.reservation_id) IN (SELECT (hotel_id, reservation_id) FROM overlap_keys)
                       THEN 'overlapping'
                       WHEN lower(n.status) = 'cancelled' THEN 'cancelled'
                       WHEN NOT EXISTS (SELECT 1 FROM inv_keys k WHERE k.hotel_id = n.hotel_id
                                        AND k.room_type_id = n.room_type_id) THEN 'unknown_room_type'
                       ELSE 'reported' END AS outcome
      FROM all_nights n)
GROUP BY ALL"""

SQL_OVER_VIEWS = _with(INVENTORY_CTES, NIGHTS_CTES) + """
SELECT f.hotel_id, f.stay_night, count(DISTINCT f.reservation_id) AS cancelled_rooms,
       CAST(sum(f.revenue_net_amount) AS DECIMAL(28,2)) AS cancelled_net_revenue,
       (SELECT k.adr FROM kpi k WHERE k.hotel_id = f.hotel_id AND k.night_of_stay = f.stay_night) AS adr
FROM facts f WHERE f.is_cancelled GROUP BY f.hotel_id, f.stay_night"""

# Every version's nights, set against those of the version before it.
BOOKING_PICKUP = """
WITH copies AS (
    SELECT DISTINCT ON (hotel_id, reservation_id, reservation_hash) *
    FROM reservation_imports
    ORDER BY hotel_id, reservation_id, reservation_hash, updated_at DESC, ingested_at DESC
),
versions AS (
    SELECT *, lag(reservation_hash) OVER w AS previous_hash, row_number() OVER w AS place
    FROM copies WINDOW w AS (PARTITION BY hotel_id, reservation_id ORDER BY updated_at, ingested_at, reservation_hash)
),
held AS (
    SELECT s.hotel_id, s.reservation_id, s.reservation_hash, s.revenue_net_amount,
           CAST(unnest(generate_series(s.start_date, s.end_date, INTERVAL 1 DAY)) AS DATE) AS night
    FROM (SELECT DISTINCT ON (hotel_id, reservation_id, reservation_hash, stay_date_hash) *
          FROM reservation_stay_dates) s
    JOIN copies c USING (hotel_id, reservation_id, reservation_hash)
    WHERE lower(c.status) IS DISTINCT FROM 'cancelled' AND s.start_date <= s.end_date
),
moves AS (
    SELECT v.hotel_id, v.updated_at, v.place, v.status, h.night, 1 AS sign, h.revenue_net_amount AS net
    FROM versions v JOIN held h USING (hotel_id, reservation_id, reservation_hash)
    UNION ALL
    SELECT v.hotel_id, v.updated_at, v.place, v.status, h.night, -1, -h.revenue_net_amount
    FROM versions v JOIN held h ON h.hotel_id = v.hotel_id AND h.reservation_id = v.reservation_id
                                AND h.reservation_hash = v.previous_hash
)
SELECT hotel_id, CAST(date_trunc('month', night) AS DATE) AS stay_month,
       CAST(date_trunc('month', updated_at) AS DATE) AS change_month,
       CASE WHEN place = 1 THEN 'new' WHEN lower(status) = 'cancelled' THEN 'cancelled' ELSE 'changed' END AS movement,
       CAST(sum(sign) AS BIGINT) AS room_nights, CAST(coalesce(sum(net), 0) AS DECIMAL(28,2)) AS net_revenue
FROM moves GROUP BY ALL HAVING sum(sign) <> 0 OR coalesce(sum(net), 0) <> 0"""

REJECT_CORRECTIONS = """
WITH records AS (
    SELECT *, replace(rejected_row, ': NaN', ': null') AS record FROM rejected_imports
),
rejects AS (
    SELECT CASE WHEN json_valid(record) THEN json_extract_string(record, '$.hotel_id') END AS hotel_id,
           CASE WHEN json_valid(record) THEN json_extract_string(record, '$.reservation_id') END AS reservation_id,
           source_filename, ingested_at
    FROM records
),
pairs AS (
    SELECT hotel_id, reservation_id, count(*) AS rejects, min(ingested_at) AS first_rejected_at,
           max(ingested_at) AS last_rejected_at
    FROM rejects GROUP BY ALL
)
SELECT p.*, (SELECT min(i.ingested_at) FROM reservation_imports i
             WHERE CAST(i.hotel_id AS VARCHAR) = p.hotel_id AND i.reservation_id = p.reservation_id
               AND i.ingested_at > p.last_rejected_at
               AND NOT EXISTS (SELECT 1 FROM rejects r WHERE r.hotel_id = p.hotel_id
                               AND r.reservation_id = p.reservation_id
                               AND r.source_filename = i.source_filename)) AS corrected_at
FROM pairs p"""

# --- booking behaviour and revenue reports ------------------------------------

RESERVATION_VERSION_CHURN = """
SELECT hotel_id, reservation_id, count(DISTINCT reservation_hash) AS versions, count(*) AS stored_rows,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
       (epoch_us(max(updated_at)) - epoch_us(min(created_at))) / 3.6e9 AS hours_to_last_change,
       bool_or(lower(status) = 'cancelled') AS ever_cancelled
FROM reservation_imports GROUP BY hotel_id, reservation_id"""

VERSIONS_EARLIEST_CTE = """
versions AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hotel_id, reservation_id, reservation_hash
                                                ORDER BY ingested_at) AS k
                   FROM reservation_imports) WHERE k = 1
)"""

STATUS_TRANSITIONS = _with(VERSIONS_EARLIEST_CTE) + """
SELECT hotel_id, from_status, to_status, count(*) AS transitions FROM (
    SELECT hotel_id, status AS to_status,
           lag(status) OVER w AS from_status, lag(reservation_hash) OVER w AS prev
    FROM versions WINDOW w AS (PARTITION BY hotel_id, reservation_id
                               ORDER BY updated_at, ingested_at, reservation_hash))
WHERE prev IS NOT NULL GROUP BY ALL"""

LATE_VERSION_REPORT = _with(VERSIONS_EARLIEST_CTE) + """
SELECT v.hotel_id, v.reservation_id, v.reservation_hash, v.updated_at, v.ingested_at,
       min(o.ingested_at) AS newer_ingested_at
FROM versions v JOIN versions o
  ON o.hotel_id = v.hotel_id AND o.reservation_id = v.reservation_id
 AND o.updated_at > v.updated_at AND o.ingested_at < v.ingested_at
GROUP BY ALL"""

UPDATED_AT_TIES = _with(NIGHTS_CTES) + """
SELECT t.hotel_id, t.reservation_id, t.tied_versions, c.reservation_hash AS winner_hash FROM (
    SELECT i.hotel_id, i.reservation_id, count(DISTINCT i.reservation_hash) AS tied_versions
    FROM reservation_imports i
    JOIN (SELECT hotel_id, reservation_id, max(updated_at) AS m FROM reservation_imports GROUP BY ALL) x
      ON x.hotel_id = i.hotel_id AND x.reservation_id = i.reservation_id AND i.updated_at = x.m
    GROUP BY ALL HAVING count(DISTINCT i.reservation_hash) > 1) t
JOIN cur c USING (hotel_id, reservation_id)"""

BOOKING_LEAD_TIME = _with(NIGHTS_CTES) + """
SELECT hotel_id, bucket, count(*) AS reservations, avg(lead_days) AS avg_lead_days FROM (
    SELECT hotel_id, lead_days,
           CASE WHEN lead_days < 0 THEN '<0' WHEN lead_days < 7 THEN '0-6' WHEN lead_days < 30 THEN '7-29'
                WHEN lead_days < 90 THEN '30-89' WHEN lead_days < 180 THEN '90-179' ELSE '180+' END AS bucket
    FROM (SELECT hotel_id, datediff('day', CAST(created_at AS DATE), arrival_date) AS lead_days FROM cur))
GROUP BY ALL"""

LENGTH_OF_STAY_MIX = _with(NIGHTS_CTES) + """
SELECT hotel_id, CAST(datediff('day', arrival_date, departure_date) AS INTEGER) AS nights, count(*) AS reservations
FROM cur WHERE lower(status) <> 'cancelled' GROUP BY ALL"""

CANCELLATION_RATE_MONTHLY = _with(NIGHTS_CTES) + """
SELECT hotel_id, CAST(date_trunc('month', arrival_date) AS DATE) AS arrival_month, count(*) AS reservations,
       count(*) FILTER (WHERE lower(status) = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE lower(status) = 'cancelled') / count(*) AS cancel_rate
FROM cur GROUP BY ALL"""

KPI_MONTHLY_ROLLUP = _with(INVENTORY_CTES, NIGHTS_CTES) + """
SELECT hotel_id, month, room_nights, booked_nights, net_revenue,
       CAST(round(CAST(net_revenue / room_nights AS DECIMAL(38,10)), 2) AS DOUBLE) AS adr FROM (
    SELECT hotel_id, CAST(date_trunc('month', stay_night) AS DATE) AS month, count(*) AS room_nights,
           count(DISTINCT stay_night) AS booked_nights, CAST(sum(revenue_net_amount) AS DECIMAL(28,2)) AS net_revenue
    FROM eligible GROUP BY ALL
    UNION ALL
    SELECT NULL, CAST(date_trunc('month', stay_night) AS DATE), count(*), count(DISTINCT stay_night),
           CAST(sum(revenue_net_amount) AS DECIMAL(28,2))
    FROM eligible GROUP BY 2)"""

HOTEL_ROOMS_CTE = """
hotel_rooms AS (SELECT hotel_id, CASE WHEN sum(quantity) > 0 THEN CAST(sum(quantity) AS BIGINT) END AS rooms
                FROM inv_active GROUP BY hotel_id)"""

REVPAR_DAILY = _with(INVENTORY_CTES, NIGHTS_CTES, HOTEL_ROOMS_CTE) + """
SELECT k.hotel_id, k.night_of_stay, r.rooms AS rooms_available,
       CASE WHEN r.rooms > 0 THEN CAST(round(CAST(k.total_net_revenue / r.rooms AS DECIMAL(38,10)), 2) AS DOUBLE) END AS revpar
FROM kpi k LEFT JOIN hotel_rooms r USING (hotel_id)"""

ROLLING_OCCUPANCY_7_NIGHTS = _with(INVENTORY_CTES, NIGHTS_CTES) + """
SELECT c.hotel_id, c.night,
       CAST(coalesce(sum(k.occupied_rooms), 0) AS BIGINT) AS rooms_7,
       CAST(coalesce(sum(k.total_net_revenue), 0) AS DECIMAL(28,2)) AS revenue_7,
       CASE WHEN (SELECT room_count FROM capacity) > 0 THEN
            round(coalesce(sum(k.occupied_rooms), 0) / (7.0 * (SELECT room_count FROM capacity)) * 100, 2) END AS occupancy_7
FROM (SELECT hotel_id, CAST(unnest(generate_series(min(night_of_stay), max(night_of_stay), INTERVAL 1 DAY)) AS DATE) AS night
      FROM kpi GROUP BY hotel_id) c
LEFT JOIN kpi k ON k.hotel_id = c.hotel_id AND k.night_of_stay BETWEEN c.night - 6 AND c.night
GROUP BY c.hotel_id, c.night"""

CHANNEL_MIX = _with(INVENTORY_CTES, NIGHTS_CTES) + """
SELECT hotel_id, month, source_name, room_nights, net_revenue,
       room_nights / sum(room_nights) OVER (PARTITION BY hotel_id, month) AS share FROM (
    SELECT e.hotel_id, CAST(date_trunc('month', e.stay_night) AS DATE) AS month, c.source_name,
           count(*) AS room_nights, CAST(sum(e.revenue_net_amount) AS DECIMAL(28,2)) AS net_revenue
    FROM eligible e JOIN cur c ON c.reservation_hash = e.reservation_hash AND c.hotel_id = e.hotel_id
                                AND c.reservation_id = e.reservation_id GROUP BY ALL)"""

MISMATCHED_ROOM_TYPES = _with(INVENTORY_CTES, NIGHTS_CTES) + """
SELECT f.hotel_id, f.room_type_id, count(DISTINCT f.reservation_id) AS reservations, count(*) AS nights,
       CAST(sum(f.revenue_net_amount) AS DECIMAL(28,2)) AS net_revenue,
       f.hotel_id IN (SELECT hotel_id FROM inv_keys) AS hotel_known
FROM facts f WHERE f.is_inventory_mismatched AND NOT f.is_cancelled GROUP BY f.hotel_id, f.room_type_id"""

FORMAT_DATETIME = """
SELECT source_filename, ingested_at, strftime(arrival_date, '%Y_%m_%d') AS arrival_text,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_text,
       strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') AS updated_text
FROM reservation_imports"""

FORMAT_KPI_VALUES = _with(INVENTORY_CTES, NIGHTS_CTES) + """
SELECT hotel_id, night_of_stay, printf('%.2f%%', occupancy_percentage) AS occupancy_text,
       CAST(total_net_revenue AS VARCHAR) || ' €' AS revenue_text, printf('%.2f €', adr) AS adr_text
FROM kpi"""

ON_THE_BOOKS_PACE = """
WITH versions AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hotel_id, reservation_id, reservation_hash
                                                ORDER BY ingested_at DESC) AS k
                   FROM reservation_imports) WHERE k = 1
),
stays AS (SELECT DISTINCT hotel_id, reservation_id, reservation_hash, start_date, end_date
          FROM reservation_stay_dates WHERE start_date <= end_date),
candidates AS (
    SELECT DISTINCT v.hotel_id, v.reservation_id,
           CAST(unnest(generate_series(s.start_date, s.end_date, INTERVAL 1 DAY)) AS DATE) AS night
    FROM versions v JOIN stays s USING (hotel_id, reservation_id, reservation_hash)
),
grid AS (
    SELECT c.*, d.days_before, CAST(c.night AS TIMESTAMP) - d.days_before * INTERVAL 1 DAY AS t
    FROM candidates c CROSS JOIN (VALUES (0), (7), (14), (30), (60), (90)) d(days_before)
),
in_effect AS (
    SELECT g.*, (SELECT v.reservation_hash FROM versions v
                 WHERE v.hotel_id = g.hotel_id AND v.reservation_id = g.reservation_id AND v.updated_at <= g.t
                 ORDER BY v.updated_at DESC, v.ingested_at DESC, v.reservation_hash DESC LIMIT 1) AS h
    FROM grid g
)
SELECT e.hotel_id, e.night AS stay_night, CAST(e.days_before AS INTEGER) AS days_before,
       count(DISTINCT e.reservation_id) AS rooms_on_books
FROM in_effect e JOIN versions v ON v.reservation_hash = e.h AND v.hotel_id = e.hotel_id
                                  AND v.reservation_id = e.reservation_id
WHERE lower(v.status) <> 'cancelled'
  AND EXISTS (SELECT 1 FROM stays s WHERE s.reservation_hash = e.h AND s.hotel_id = e.hotel_id
                AND s.reservation_id = e.reservation_id AND s.start_date <= e.night AND e.night <= s.end_date)
GROUP BY ALL"""

RESERVATION_NIGHTS_AS_OF = (_with(INVENTORY_CTES, NIGHTS_CTES) + """
SELECT hotel_id, reservation_id, stay_night, status, room_type_id, revenue_net_amount,
       is_inventory_mismatched, is_cancelled FROM facts""").replace(
    "FROM reservation_imports)", "FROM reservation_imports WHERE ingested_at <= TIMESTAMP '2026-03-01 00:00:00')").replace(
    "FROM reservation_stay_dates s JOIN", "FROM (SELECT * FROM reservation_stay_dates WHERE ingested_at <= TIMESTAMP '2026-03-01 00:00:00') s JOIN").replace(
    "FROM inv_lines l JOIN inv_accepted a USING (source_filename, pickup_at)",
    "FROM inv_lines l JOIN inv_accepted a USING (source_filename, pickup_at) WHERE l.pickup_at <= TIMESTAMP '2026-03-01 00:00:00'")

# Every line of every accepted snapshot takes part: nights are paired with each
# matching line, overlaps are counted on the paired rows, capacity counts all
# such lines with a quantity.
KPI_DAILY_ALL_INVENTORY = _with(INVENTORY_CTES, NIGHTS_CTES) + """,
paired AS (
    SELECT n.*, i.hotel_id IS NULL AS mismatched
    FROM all_nights n LEFT JOIN inv_typed i ON i.hotel_id = n.hotel_id AND i.room_type_id = n.room_type_id
),
paired_overlaps AS (
    SELECT DISTINCT hotel_id, reservation_id FROM paired
    GROUP BY hotel_id, reservation_id, stay_night HAVING count(*) > 1
),
paired_eligible AS (
    SELECT * FROM paired p
    WHERE NOT mismatched AND lower(status) <> 'cancelled'
      AND NOT EXISTS (SELECT 1 FROM paired_overlaps o WHERE o.hotel_id = p.hotel_id AND o.reservation_id = p.reservation_id)
),
all_capacity AS (SELECT count(quantity) AS room_count FROM inv_typed),
paired_daily AS (
    SELECT hotel_id, stay_night AS night_of_stay, count(DISTINCT reservation_id) AS occupied_rooms,
           CAST(sum(revenue_net_amount) AS DECIMAL(28,2)) AS total_net_revenue
    FROM paired_eligible GROUP BY ALL
)
SELECT d.hotel_id, d.night_of_stay, d.occupied_rooms,
       CASE WHEN c.room_count > 0 THEN round(CAST(d.occupied_rooms AS DOUBLE) / c.room_count * 100, 2) END
           AS occupancy_percentage,
       d.total_net_revenue, round(CAST(d.total_net_revenue AS DOUBLE) / d.occupied_rooms, 0) AS adr
FROM paired_daily d CROSS JOIN all_capacity c"""

INVALID_REPORT_REQUESTS = """
SELECT request_id, hotel_id, start_date, end_date, export_type,
       CASE WHEN hotel_id IS NULL THEN 'missing_hotel'
            WHEN start_date IS NULL OR end_date IS NULL THEN 'missing_range'
            WHEN start_date > end_date THEN 'reversed_range'
            ELSE 'unsupported_export_type' END AS reason
FROM kpi_requests
WHERE NOT (hotel_id IS NOT NULL AND start_date <= end_date AND upper(trim(export_type)) IN ('CSV', 'HTML'))"""

INVENTORY_HISTORY_VALIDITY = _with(INVENTORY_CTES) + """,
snaps AS (
    SELECT pickup_at, row_number() OVER (ORDER BY pickup_at) AS snap_no,
           lead(pickup_at) OVER (ORDER BY pickup_at) AS next_pickup
    FROM (SELECT DISTINCT pickup_at FROM inv_typed)
),
per_key AS (
    SELECT t.hotel_id, t.room_type_id, s.snap_no, CAST(sum(t.quantity) AS BIGINT) AS total_quantity
    FROM inv_typed t JOIN snaps s USING (pickup_at) GROUP BY ALL
),
marked AS (
    SELECT *, CASE WHEN lag(snap_no) OVER w IS NULL OR lag(snap_no) OVER w <> snap_no - 1
                        OR lag(total_quantity) OVER w <> total_quantity THEN 1 ELSE 0 END AS starts
    FROM per_key WINDOW w AS (PARTITION BY hotel_id, room_type_id ORDER BY snap_no)
),
runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY hotel_id, room_type_id ORDER BY snap_no) AS run FROM marked
),
spans AS (
    SELECT hotel_id, room_type_id, run, min(snap_no) AS first_no, max(snap_no) AS last_no,
           min(total_quantity) AS total_quantity
    FROM runs GROUP BY ALL
)
SELECT p.hotel_id, p.room_type_id, f.pickup_at AS valid_from, l.next_pickup AS valid_to, p.total_quantity
FROM spans p JOIN snaps f ON f.snap_no = p.first_no JOIN snaps l ON l.snap_no = p.last_no"""

REJECT_REASON_SUMMARY = """
WITH numbered AS (
    SELECT row_number() OVER () AS row_id, * FROM rejected_imports
),
errors AS (
    SELECT source_filename, row_id, '<unparseable>' AS field_name, 'header' AS scope FROM numbered
    WHERE NOT (coalesce(json_valid(rejected_row), false) AND coalesce(json_valid(validation_errors), false))
    UNION ALL
    SELECT source_filename, row_id, unnest(json_extract_string(validation_errors, '$[*].field_name')), 'header'
    FROM numbered WHERE json_valid(rejected_row) AND json_valid(validation_errors)
    UNION ALL
    SELECT source_filename, row_id,
           unnest(json_extract_string(rejected_row, '$.stay_dates[*].validation_errors[*].field_name')), 'stay'
    FROM numbered WHERE json_valid(rejected_row) AND json_valid(validation_errors)
)
SELECT source_filename, field_name, scope, count(*) AS errors, count(DISTINCT row_id) AS rows
FROM errors GROUP BY ALL"""
