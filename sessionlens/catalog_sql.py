"""DuckDB statements that state what the catalog's reports return.

They run over views named like the input tables (``click_log``,
``buy_log``, ``test_click_log``, ``session_scores``) and serve as
independent checks of the Spark plans: each is written the plain,
single-machine way, with one global window and no skew handling.
"""

# Clicks in session order with their neighbours, gap and flags.
_ORDERED = """
with o as (
  select *,
         row_number() over w as position,
         lag(item_id) over w as prev_item,
         lead(item_id) over w as next_item,
         lag(ts) over w as prev_ts
  from {log}
  window w as (partition by session_id order by ts, line_no)
), a as (
  select *,
         coalesce(prev_item = item_id, false) as is_repeat,
         coalesce(prev_item = item_id, false) or coalesce(next_item = item_id, false) as in_run,
         (epoch_us(ts) - epoch_us(prev_ts)) // 1000 as gap_ms
  from o
), items as (
  select session_id, item_id,
         count(*) as f3,
         greatest(count(*) filter (where in_run), 1) as f6,
         max(gap_ms) filter (where is_repeat) as f7
  from a group by session_id, item_id
), sessions as (
  select s.session_id, s.p1,
         s.p1::double / s.n_items as p2,
         s.p3, s.p4,
         case when s.p1 > 1 then s.p3::double / (s.p1 - 1) end as p5,
         i.p6, i.p10, i.p11
  from (select session_id, count(*) as p1, count(distinct item_id) as n_items,
               (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000 as p3,
               coalesce(max(gap_ms), 0) as p4
        from a group by session_id) s
  join (select session_id, max(f3) as p6, max(f6) as p10, max(f7) as p11
        from items group by session_id) i using (session_id)
)
"""

ORDERED_CLICKS_SQL = _ORDERED.format(log="click_log") + \
    "select line_no, session_id, item_id, ts, position from a"

CLICK_REPEAT_FLAGS_SQL = _ORDERED.format(log="click_log") + \
    "select line_no, session_id, item_id, is_repeat from a"

CLICK_RUN_FLAGS_SQL = _ORDERED.format(log="click_log") + \
    "select line_no, session_id, item_id, in_run from a"

CLICK_GAPS_SQL = _ORDERED.format(log="click_log") + "select line_no, session_id, gap_ms from a"

ITEM_FEATURES_SQL = _ORDERED.format(log="click_log") + \
    "select session_id, item_id, f3, f6, f7 from items"

F3_ITEM_CLICKS_SQL = _ORDERED.format(log="click_log") + "select session_id, item_id, f3 from items"
F6_SEQUENT_CLICKS_SQL = _ORDERED.format(log="click_log") + "select session_id, item_id, f6 from items"
F7_MAX_REPEAT_GAP_SQL = _ORDERED.format(log="click_log") + "select session_id, item_id, f7 from items"
DEFINED_REPEAT_GAPS_SQL = _ORDERED.format(log="click_log") + \
    "select session_id, item_id, f7 from items where f7 is not null"

SESSION_FEATURES_SQL = _ORDERED.format(log="click_log") + \
    "select session_id, p1, p2, p3, p4, p5, p6, p10, p11 from sessions"

TEST_SESSION_FEATURES_SQL = _ORDERED.format(log="test_click_log") + \
    "select session_id, p1, p2, p3, p4, p5, p6, p10, p11 from sessions"


def _one_session_feature(name: str) -> str:
    return _ORDERED.format(log="click_log") + f"select session_id, {name} from sessions"


SESSION_CLICKS_SQL = _one_session_feature("p1")
SESSION_MEAN_ITEM_CLICKS_SQL = _one_session_feature("p2")
SESSION_DURATION_SQL = _one_session_feature("p3")
SESSION_MAX_GAP_SQL = _one_session_feature("p4")
SESSION_MEAN_GAP_SQL = _one_session_feature("p5")
SESSION_MAX_ITEM_CLICKS_SQL = _one_session_feature("p6")
SESSION_MAX_SEQUENT_CLICKS_SQL = _one_session_feature("p10")
SESSION_MAX_REPEAT_GAP_SQL = _one_session_feature("p11")

SENTINEL_ENCODING_SQL = _ORDERED.format(log="click_log") + "select session_id, " + ", ".join(
    f"coalesce({c}::double, 3.4028234663852886e38) as {c}"
    for c in ("p1", "p2", "p3", "p4", "p5", "p6", "p10", "p11")) + " from sessions"

FEATURE_VECTORS_SQL = _ORDERED.format(log="click_log") + "select session_id, [" + ", ".join(
    f"coalesce({c}::float, 3.4028234663852886e38::float)"
    for c in ("p1", "p2", "p3", "p4", "p5", "p6", "p10", "p11")) + "] as features from sessions"

FEATURE_DISTRIBUTION_SQL = _ORDERED.format(log="click_log") + """
, long as (
  select i, feature, value from sessions,
  lateral (values """ + ", ".join(
    f"({i}, '{c}', {c}::double)" for i, c in enumerate(
        ("p1", "p2", "p3", "p4", "p5", "p6", "p10", "p11"))) + """) t(i, feature, value)
)
select feature, value, count(*) as sessions from long
group by i, feature, value order by i, value nulls last
"""

SESSION_KEYS_SQL = "select distinct session_id from click_log order by session_id"

RANKED_SESSION_ITEMS_SQL = """
select session_id, item_id, count(*) as clicks,
       (row_number() over (partition by session_id order by count(*) desc, item_id))::int as item_rank
from click_log group by session_id, item_id
"""

SESSION_LABELS_SQL = """
select c.session_id, (b.session_id is not null)::int as label
from (select distinct session_id from click_log) c
left join (select distinct session_id from buy_log) b using (session_id)
"""

UNCLICKED_BUY_SESSIONS_SQL = """
select session_id, count(*) as buy_lines from buy_log
where session_id not in (select session_id from click_log)
group by session_id
"""

TRAINING_TABLE_SQL = _ORDERED.format(log="click_log") + """
select s.session_id, p1, p2, p3, p4, p5, p6, p10, p11,
       (b.session_id is not null)::int as label
from sessions s left join (select distinct session_id from buy_log) b using (session_id)
"""

BALANCED_CLASS_WEIGHTS_SQL = """
with l as (
  select c.session_id, (b.session_id is not null)::int as label
  from (select distinct session_id from click_log) c
  left join (select distinct session_id from buy_log) b using (session_id)
)
select session_id, label,
       (count(*) over ())::double / (2 * count(*) over (partition by label)) as weight
from l
"""

_SCORED = """
with labelled as (
  select s.run_id, s.session_id, s.{value}, (b.session_id is not null)::int as label
  from (select distinct run_id, session_id, {value} from session_scores
        where {value} is not null) s
  left join (select distinct session_id from buy_log) b using (session_id)
  where s.session_id in (select session_id from click_log)
)
"""

BINARY_METRICS_SQL = _SCORED.format(value="prediction") + """
, c as (
  select run_id,
         count(*) filter (where label = 1 and prediction = 1) as tp,
         count(*) filter (where label = 0 and prediction = 1) as fp,
         count(*) filter (where label = 1 and prediction = 0) as fn,
         count(*) filter (where label = prediction) as correct,
         count(label) as n
  from (select distinct run_id from session_scores) left join labelled using (run_id) group by run_id
), m as (
  select run_id,
         coalesce(tp::double / nullif(tp + fp, 0), 0) as precision,
         coalesce(tp::double / nullif(tp + fn, 0), 0) as recall,
         coalesce(correct::double / nullif(n, 0), 0) as accuracy
  from c
)
select run_id, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) as f1, accuracy
from m
"""

ROC_AUC_SQL = _SCORED.format(value="score") + """
, g as (
  select run_id, score,
         count(*) filter (where label = 1) as pos,
         count(*) filter (where label = 0) as neg
  from (select distinct run_id from session_scores) left join labelled using (run_id) group by run_id, score
), r as (
  select *, coalesce(sum(neg) over (partition by run_id order by score
                                    rows between unbounded preceding and 1 preceding), 0) as below
  from g
)
select run_id,
       case when sum(pos) > 0 and sum(neg) > 0
            then (sum(2 * pos * below + pos * neg))::double / (2.0 * sum(pos) * sum(neg)) end as auc,
       sum(pos)::bigint as positives, sum(neg)::bigint as negatives
from r group by run_id
"""

TIMESTAMP_ROUNDTRIP_SQL = """
select line_no, ts, strftime(ts, '%Y-%m-%dT%H:%M:%S.%fZ') as ts_text from click_log
"""

HEAD_PARTITION_SQL = """
with r as (
  select session_id, row_number() over (order by line_no) as rn, count(*) over () as total
  from click_log
)
select line_no, session_id, ts, item_id, category from click_log
where session_id in (select session_id from r where rn <= floor(0.25 * total))
"""

# Store round trips and merges return exactly the features they hold.
READ_ITEM_FEATURES_SQL = ITEM_FEATURES_SQL
MERGE_ITEM_FEATURES_SQL = ITEM_FEATURES_SQL
SESSION_FEATURE_STORE_SQL = SESSION_FEATURES_SQL
LOAD_OR_COMPUTE_FEATURES_SQL = SESSION_FEATURES_SQL
SESSION_FEATURE_UPSERT_SQL = SESSION_FEATURES_SQL

WRITE_EVENT_LOG_SQL = """
select line_no,
       session_id::varchar || ',' || strftime(ts, '%Y-%m-%dT%H:%M:%S.%fZ') || ',' ||
       item_id::varchar || ',' ||
       case when category is null then 'NA'
            when regexp_matches(category, '[,"\\r\\n]')
                 then '"' || replace(category, '"', '""') || '"'
            else category end as line
from click_log
"""

WRITE_ITEM_FEATURES_SQL = _ORDERED.format(log="click_log") + """
select 0::bigint as row_no, 'Session ID,Item ID,Counts,Sequent Clicks,Time Difference' as line
union all
select row_number() over (order by session_id, item_id) as row_no,
       session_id::varchar || ',' || item_id::varchar || ',' || f3::varchar || ',' ||
       f6::varchar || ',' || coalesce(f7::varchar, '3.4028234663852886e+38') as line
from items
"""

WRITE_METRICS_SQL = BINARY_METRICS_SQL.replace(
    "select run_id, precision, recall,\n       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) as f1, accuracy\nfrom m",
    """, f as (
  select run_id, precision, recall,
         coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) as f1, accuracy
  from m
)
select run_id, 1 as line_no, 'Precision: ' || precision::varchar as line from f
union all select run_id, 2, 'Recall: ' || recall::varchar from f
union all select run_id, 3, 'F1-Score: ' || f1::varchar from f
union all select run_id, 4, 'Accuracy: ' || accuracy::varchar from f""")

WRITE_PREDICTIONS_SQL = """
select row_number() over (order by session_id, prediction) as row_no, session_id,
       prediction::varchar as line
from (select distinct session_id, prediction from session_scores
      where run_id = 'gbt-500-d4-0915' and prediction is not null)
"""

# One trailing carriage return dropped, empty lines skipped, fields split on commas.
_LINES = """
with l as (
  select log, file_name, line_no, regexp_replace(line, '\\r$', '') as text
  from log_lines where log in ({logs})
), f as (
  select *, string_split(text, ',') as parts from l where text <> ''
)
"""

_TS = ("case when regexp_matches(parts[2], "
       "'^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{1,6}}Z$') "
       "then try_strptime(rtrim(parts[2], 'Z'), '%Y-%m-%dT%H:%M:%S.%f') end")

CLICK_LOG_INGEST_SQL = _LINES.format(logs="'clicks', 'test'") + """
, t as (
  select log, file_name, line_no, parts,
         case when regexp_matches(parts[1], '^[+-]?[0-9]+$') then try_cast(parts[1] as bigint) end as session_id,
         """ + _TS.format() + """ as ts,
         case when regexp_matches(parts[3], '^[+-]?[0-9]+$') then try_cast(parts[3] as bigint) end as item_id
  from f where len(parts) = 4
)
select log, file_name, line_no, session_id, ts, item_id,
       case when parts[4] in ('NA', '') then null else parts[4] end as category
from t where session_id is not null and ts is not null and item_id is not null
"""

BUY_LOG_INGEST_SQL = _LINES.format(logs="'buys'") + """
, t as (
  select file_name, line_no, parts,
         case when regexp_matches(parts[1], '^[+-]?[0-9]+$') then try_cast(parts[1] as bigint) end as session_id,
         """ + _TS.format() + """ as ts,
         case when regexp_matches(parts[3], '^[+-]?[0-9]+$') then try_cast(parts[3] as bigint) end as item_id,
         case when regexp_matches(parts[4], '^[+-]?[0-9]+$') then try_cast(parts[4] as int) end as price,
         case when regexp_matches(parts[5], '^[+-]?[0-9]+$') then try_cast(parts[5] as int) end as quantity
  from f where len(parts) = 5 and not list_contains(parts, '')
)
select file_name, line_no, session_id, ts, item_id, price, quantity
from t where session_id is not null and ts is not null and item_id is not null
  and price is not null and quantity is not null
"""

ITEM_TRAINING_TABLE_SQL = _ORDERED.format(log="click_log") + """
select i.session_id, i.item_id, f3, f6, f7, (b.item_id is not null)::int as bought
from items i
left join (select distinct session_id, item_id from buy_log) b using (session_id, item_id)
"""

HOT_SESSIONS_SQL = """
select session_id, count(*) as clicks, floor(date_diff('microsecond', min(ts), max(ts)) / 1000)::bigint as span_ms
from click_log group by session_id having count(*) > 100
"""

ITEM_CONVERSION_RATES_SQL = """
with c as (select distinct item_id, session_id from click_log), b as (select distinct item_id, session_id from buy_log)
select item_id, count(c.session_id) as clicked_sessions, count(b.session_id) as bought_sessions,
       count(*) filter (where c.session_id is not null and b.session_id is not null) as converted_sessions,
       count(*) filter (where c.session_id is not null and b.session_id is not null)::double
         / nullif(count(c.session_id), 0) as conversion_rate
from c full join b using (item_id, session_id) group by item_id
"""

THRESHOLD_METRICS_SQL = _SCORED.format(value="score") + """
, u as (select * from labelled where not isnan(score)), t as (
  select run_id, score as threshold,
         sum(count(*)) over w as predicted, sum(sum(label)) over w as hits,
         sum(sum(label)) over (partition by run_id) as actual
  from u group by run_id, score window w as (partition by run_id order by score desc)
)
select run_id, threshold, predicted::bigint as predicted, hits::double / predicted as precision,
       coalesce(hits::double / nullif(actual, 0), 0) as recall, 2.0 * hits / (predicted + actual) as f1
from t
"""

_LONG = "select '{c}' as feature, {c}::double as value{more} from {table}"
_FEATURES = ("p1", "p2", "p3", "p4", "p5", "p6", "p10", "p11")

FEATURE_LABEL_RATES_SQL = "with t as (" + TRAINING_TABLE_SQL + "), l as (" + " union all ".join(
    _LONG.format(c=c, more=", label", table="t") for c in _FEATURES) + """
), d as (
  select *, case when value is not null then
      1 + 10 * (rank() over (partition by feature order by value nulls last) - 1)
        // (count(value) over (partition by feature)) end::int as decile
  from l
)
select feature, decile, min(value) as min_value, max(value) as max_value, count(*) as sessions, avg(label) as buy_share
from d group by feature, decile
"""

FEATURE_SHIFT_SQL = ("with a as (" + SESSION_FEATURES_SQL + "), b as (" + TEST_SESSION_FEATURES_SQL + "), l as ("
                     + " union all ".join(_LONG.format(c=c, more=f", {x} as a, {1 - x} as b", table="ba"[x])
                                          for c in _FEATURES for x in (0, 1)) + """
), s as (
  select feature, sum(a) over w / sum(a) over f as share_a, sum(b) over w / sum(b) over f as share_b
  from l where value is not null
  window w as (partition by feature order by value), f as (partition by feature)
), d as (select feature, max(abs(share_a - share_b)) as distance from s group by feature)
select feature, count(value) filter (where a = 1) / sum(a) as train_defined,
       count(value) filter (where b = 1) / sum(b) as test_defined, any_value(distance) as distance
from l left join d using (feature) group by feature
""")
