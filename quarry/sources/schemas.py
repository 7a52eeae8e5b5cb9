"""Declared schemas of the input tables.

Reading with a declared schema skips schema inference, which otherwise reads Parquet footers in
a separate job every time a table is opened; with many files per table that job is the first
cost of every query.  Columns a file lacks read as NULL.
"""

TABLE_SCHEMAS = {
    "agent_runs": (
        "run_id bigint, ts double, iso string, check_id string, task string, status string, "
        "final_output string, plan struct<kind:string,needs_web:boolean,queries:array<string>>, "
        "attempts array<struct<attempt:int,verdict:string,accepted:boolean,t_executor_s:double,"
        "t_supervisor_s:double,errors:string>>, evidence_meta struct<queries:array<string>,"
        "time_range:string,elapsed_s:double,sources:array<struct<url:string,domain:string,trust:int,"
        "fetched:boolean,error:string>>>, escalation_s double"
    ),
    "coin_feed": (
        "fetch_id bigint, seq int, coin_id string, symbol string, name string, current_price double, "
        "market_cap double, total_volume double, last_updated string, fetched_at timestamp_ntz, "
        "staged_at timestamp_ntz"
    ),
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "eval_tasks": (
        "check_id string, task string, kind string, status_in array<string>, json_parses boolean, "
        "json_equals string, must_include_any array<string>, must_include_all array<string>, "
        "must_not_include array<string>, min_sources int"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "issues": (
        "issue_key string, created string, resolutiondate string, priority_name string, status_name string, "
        "status_category_name string, resolution_name string, issuetype_name string, project_key string, "
        "project_name string, summary string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
        "l_shipdate timestamp_ntz"
    ),
    "model_replies": (
        "reply_id bigint, run_id bigint, attempt int, role string, model string, raw_text string, "
        "call_ok boolean, error string, eval_count bigint, eval_duration bigint, prompt_eval_count bigint, "
        "prompt_eval_duration bigint, total_duration bigint"
    ),
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "payments": (
        "txn_id bigint, user_name string, amount string, city string, batch string, created_at timestamp_ntz, "
        "meta string"
    ),
    "people_lines": "file_id bigint, line_no int, line string",
    "region": "r_regionkey int, r_name string",
    "request_log": (
        "log_id bigint, ts string, method string, endpoint string, status int, duration_ms int, user_id bigint"
    ),
    "search_hits": (
        "hit_id bigint, run_id bigint, query_pos int, query string, engine string, rank int, url string, "
        "title string, snippet string, published string, source string, unresponsive_engines array<string>, "
        "collected_at timestamp_ntz"
    ),
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "task_lines": "file_id bigint, line_no int, line string",
    "web_pages": (
        "page_id bigint, url string, content_type string, http_status int, html string, error string, "
        "fetched_at timestamp_ntz"
    ),
}
