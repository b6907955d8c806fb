"""DuckDB reference queries that compute the consumers' expected results over the whole log, for use in tests.

DuckDB's JSON reader is more lenient than the consumers about trailing commas, duplicate keys and the format
of numeric literals. The tests cover those cases with a reference model that processes one message at a time.
"""

from tillworks.schema import Field, FieldKind
from tillworks.streaming import topics
from tillworks.streaming.topics import Topic

_INTEGER_FORMAT = (r"-?[0-9]+", "INTEGER")
_FORMATS_BY_KIND = {
    FieldKind.ID: (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", "VARCHAR"),
    FieldKind.TIME: (
        r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
        "TIMESTAMP",
    ),
    FieldKind.INT: _INTEGER_FORMAT,
    FieldKind.SECONDS: _INTEGER_FORMAT,
    FieldKind.MONEY: (r"-?[0-9]+(\.[0-9]+)?", "DECIMAL(10,2)"),
    FieldKind.BOOL: ("true|false", "BOOLEAN"),
}


def _field_value_sql(field: Field, topic: Topic) -> str:
    json_type = f"json_type(doc, '$.{field.name}')"
    text = f"json_extract_string(doc, '$.{field.name}')"
    if field.kind is FieldKind.TEXT:
        is_valid = f"length({text}) <= {field.width}" if field.width else "true"
        value = text
    else:
        pattern, sql_type = _FORMATS_BY_KIND[field.kind]
        is_valid = f"regexp_full_match({text}, '{pattern}')"
        value = (
            f"lower({text})"
            if field.kind is FieldKind.ID
            else f"try_cast({text} AS {sql_type})"
        )
    default = (topic.defaults or {}).get(field.name, "NULL")
    return f"CASE WHEN {json_type} IS NULL THEN {default} WHEN {json_type} NOT IN ('OBJECT', 'ARRAY') AND {is_valid} THEN {value} END"


def _field_error_sql(field: Field, topic: Topic) -> str:
    json_type = f"json_type(doc, '$.{field.name}')"
    absent_error = "'absent'" if field.required or topic.defaults is None else "NULL"
    null_error = "'null_required'" if field.required else "NULL"
    return f"""{{'name': '{field.name}', 'reason': CASE
        WHEN {json_type} IS NULL THEN {absent_error}
        WHEN {json_type} = 'NULL' THEN {null_error}
        WHEN "{field.name}" IS NOT NULL THEN NULL
        WHEN {field.kind is FieldKind.TEXT} AND {json_type} NOT IN ('OBJECT', 'ARRAY') THEN 'too_long'
        ELSE 'bad_value' END}}"""


def decoded_messages_sql(topic: Topic) -> str:
    """Build SQL for a topic's distinct messages, with typed fields and the first validation error in ``fault``."""
    values = ", ".join(
        f'{_field_value_sql(field, topic)} AS "{field.name}"' for field in topic.fields
    )
    errors = ", ".join(_field_error_sql(field, topic) for field in topic.fields)
    return f"""
    SELECT * EXCLUDE (doc),
           if(doc IS NULL, {{'name': NULL, 'reason': 'not_object'}},
              list_filter([{errors}], lambda fault: fault.reason IS NOT NULL)[1]) AS fault
    FROM (SELECT *, {values}
          FROM (SELECT DISTINCT *,
                       if(json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]'), payload, NULL) AS doc
                FROM inbound_messages WHERE topic = '{topic.name}'))"""


def well_formed_messages_sql(topic: Topic) -> str:
    return f"SELECT * EXCLUDE (topic, payload, fault) FROM ({decoded_messages_sql(topic)}) WHERE fault IS NULL"


def first_arrivals_sql(topic: Topic, condition: str = "true") -> str:
    """Build SQL for the earliest well-formed message per id among those matching ``condition``."""
    return f"""SELECT * FROM ({well_formed_messages_sql(topic)}) WHERE {condition}
               QUALIFY row_number() OVER (PARTITION BY {topic.key} ORDER BY arrival_no) = 1"""


def new_rows_sql(topic: Topic) -> str:
    """Build SQL for the first arrivals whose id is not in the stored table."""
    return f"SELECT * FROM ({first_arrivals_sql(topic)}) ANTI JOIN {topic.table.name} USING ({topic.key})"


def upserted_table_sql(topic: Topic) -> str:
    """Build SQL for a table after upserting its topic. Mutable columns take the latest value, others the first."""
    columns = ", ".join(
        f"{'last' if name in topic.table.mutable else 'first'}({name} ORDER BY arrival_no NULLS FIRST) AS {name}"
        for name in topic.columns[1:]
    )
    return f"""SELECT {topic.key}, {columns}
               FROM (SELECT * FROM {topic.table.name} UNION ALL BY NAME {well_formed_messages_sql(topic)})
               GROUP BY {topic.key}"""


def sequential_dedup_sql(topic: Topic, condition: str = "true") -> str:
    """Build SQL for well-formed messages matching ``condition`` whose id and secondary key are unused on arrival."""
    table = topic.table.name
    secondary_key = ", ".join(topic.table.second_key)
    key_expr = " || ' ' || ".join(
        f"{column}::VARCHAR" for column in topic.table.second_key
    )
    return f"""
    WITH RECURSIVE offers AS MATERIALIZED (
        SELECT *, 'id ' || {topic.key} AS id_claim, 'key ' || {key_expr} AS key_claim,
               row_number() OVER (ORDER BY arrival_no) AS turn
        FROM ({well_formed_messages_sql(topic)}) message
        ANTI JOIN {table} USING ({topic.key}) ANTI JOIN {table} stored USING ({secondary_key})
        WHERE {condition}
    ), walk(turn, taken, is_admitted) AS (
        SELECT 0::BIGINT, []::VARCHAR[], false
        UNION ALL
        SELECT turn, if(is_free, taken || claims, taken), is_free
        FROM (SELECT offers.turn, taken, [id_claim, key_claim] AS claims, NOT list_has_any(taken, claims) AS is_free
              FROM walk JOIN offers ON offers.turn = walk.turn + 1)
    )
    SELECT offers.* FROM offers JOIN walk USING (turn) WHERE is_admitted"""


INGEST_SESSIONS = upserted_table_sql(topics.SESSIONS)
INGEST_CARTS = upserted_table_sql(topics.CARTS)
INGEST_CART_ITEMS = upserted_table_sql(topics.CART_ITEMS)
INGEST_ORDERS = upserted_table_sql(topics.ORDERS)
INGEST_ORDER_ITEMS = upserted_table_sql(topics.ORDER_ITEMS)
INGEST_SUPPORT_TICKETS = upserted_table_sql(topics.SUPPORT_TICKETS)
INGEST_WISHLISTS = f"SELECT * EXCLUDE (arrival_no, arrived_at) FROM ({first_arrivals_sql(topics.WISHLISTS)})"
INGEST_TICKET_MESSAGES = f"SELECT * EXCLUDE (arrival_no, arrived_at) FROM ({first_arrivals_sql(topics.TICKET_MESSAGES)})"

_VIEW_HAS_PARENTS = f"""
    (product_id IS NULL OR product_id IN (SELECT product_id FROM products))
    AND (session_id IS NULL OR session_id IN (SELECT session_id FROM shop_sessions)
         OR EXISTS (FROM ({well_formed_messages_sql(topics.SESSIONS)}) visit
                    WHERE visit.session_id = message.session_id AND visit.arrival_no < message.arrival_no))"""

INGEST_PRODUCT_VIEWS = f"""
SELECT * FROM product_views
UNION ALL
SELECT view_id, session_id, product_id, view_timestamp, view_duration, source_page
FROM ({sequential_dedup_sql(topics.PRODUCT_VIEWS, _VIEW_HAS_PARENTS)})
"""

INGEST_QUARANTINE = " UNION ALL ".join(
    f"""SELECT arrival_no, topic, payload, fault.name AS field_name, fault.reason
        FROM ({decoded_messages_sql(topic)}) WHERE fault IS NOT NULL"""
    for topic in topics.EVENT_TOPICS
)

INGEST_STOP_ON_ERROR = " UNION ALL ".join(
    f"""SELECT '{topic.name}' AS topic, min(failed) AS failed_arrival_no,
               count(*) FILTER (failed IS NULL OR arrival_no < failed) AS consumed,
               count(DISTINCT {topic.key}) FILTER (failed IS NULL OR arrival_no < failed) AS target_rows,
               count(*) FILTER (arrival_no > failed) AS unread
        FROM (SELECT *, min(arrival_no) FILTER (fault IS NOT NULL) OVER () AS failed FROM ({decoded_messages_sql(topic)}))"""
    for topic in topics.EVENT_TOPICS
    if topic is not topics.PRODUCT_VIEWS
)


def _waves(topic: Topic) -> str:
    """Build a CTE assigning replay waves to a topic's candidates. Requires its parents' ``<table>_waves`` CTEs."""
    topics_by_table = {
        event_topic.table.name: event_topic for event_topic in topics.EVENT_TOPICS
    }
    parent_waves = []
    for foreign_key in topic.table.foreign_keys:
        parent_wave = "NULL"
        if foreign_key.parent in topics_by_table:
            parent_wave = f"(SELECT wave FROM {foreign_key.parent}_waves WHERE row_id = message.{foreign_key.name})"
        is_satisfied = f"{foreign_key.name} IS NULL OR {foreign_key.name} IN (SELECT #1 FROM {foreign_key.parent})"
        parent_waves.append(f"if({is_satisfied}, 0, {parent_wave})")
    candidates = (
        first_arrivals_sql(topic)
        if topic in (topics.WISHLISTS, topics.TICKET_MESSAGES)
        else new_rows_sql(topic)
    )
    return f"""{topic.table.name}_waves AS MATERIALIZED (
        SELECT '{topic.name}' AS topic, {topic.key} AS row_id, arrival_no,
               if(list_count(parents) = len(parents), list_max(parents) + 1, NULL) AS wave
        FROM (SELECT *, [{", ".join(parent_waves)}] AS parents FROM ({candidates}) message))"""


REPLAY_LATE_PARENTS = f"""
WITH {", ".join(map(_waves, topics.EVENT_TOPICS))}
{" UNION ALL ".join(f"SELECT * FROM {topic.table.name}_waves" for topic in topics.EVENT_TOPICS)}
"""

STREAM_HOURLY_REVENUE = f"""
SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS item_count, sum(quantity)::BIGINT AS units_sold,
       sum(unit_price::DECIMAL(21,2) * quantity)::DECIMAL(31,2) AS revenue
FROM ({first_arrivals_sql(topics.ORDER_ITEMS)}) GROUP BY hour_start
"""

STREAM_CART_STATUS = f"""
SELECT cart_day, count(*) AS cart_count, count(*) FILTER (status = 'active') AS active_carts,
       count(*) FILTER (status = 'abandoned') AS abandoned_carts,
       count(*) FILTER (status = 'completed') AS completed_carts,
       100 * abandoned_carts / cart_count AS abandoned_cart_rate
FROM (SELECT arg_min(created_at, arrival_no)::DATE AS cart_day, lower(arg_max(status, arrival_no)) AS status
      FROM ({well_formed_messages_sql(topics.CARTS)}) GROUP BY cart_id)
GROUP BY cart_day
"""

STREAM_CONVERSION_FUNNEL = f"""
SELECT product_id, count(*) FILTER (stage = 1) AS views, count(*) FILTER (stage = 2) AS cart_adds,
       count(*) FILTER (stage = 3) AS purchases, 100 * cart_adds / nullif(views, 0) AS cart_conversion,
       100 * purchases / nullif(cart_adds, 0) AS purchase_conversion
FROM (SELECT product_id, 1 AS stage FROM ({upserted_table_sql(topics.PRODUCT_VIEWS)})
      UNION ALL SELECT product_id, 2 FROM ({INGEST_CART_ITEMS})
      UNION ALL SELECT product_id, 3 FROM ({INGEST_ORDER_ITEMS}))
WHERE product_id IS NOT NULL GROUP BY product_id
"""

STREAM_LOW_STOCK_ALERTS = f"""
SELECT product_id, min(arrival_no) AS arrival_no, arg_min(stock, arrival_no)::BIGINT AS stock_left
FROM (SELECT product_id, arrival_no,
             stock_quantity - sum(quantity) OVER (PARTITION BY product_id ORDER BY arrival_no) AS stock
      FROM ({new_rows_sql(topics.ORDER_ITEMS)}) JOIN products USING (product_id))
WHERE stock < 10 GROUP BY product_id
"""

STREAM_TICKET_FIRST_RESPONSE = f"""
SELECT ticket_id, priority, t.created_at, count(message_id) AS message_count,
       min(m.created_at) FILTER (sender_type = 'Support Agent' AND m.created_at >= t.created_at) AS first_response_at,
       (epoch_us(first_response_at) - epoch_us(t.created_at)) // 1000000 AS wait_seconds
FROM ({first_arrivals_sql(topics.SUPPORT_TICKETS)}) t
LEFT JOIN ({first_arrivals_sql(topics.TICKET_MESSAGES)}) m USING (ticket_id)
GROUP BY ticket_id, priority, t.created_at
"""

LANDED_LOG = f"""
WITH records AS (
    FROM broker_records WHERE topic IN {tuple(topic.name for topic in topics.EVENT_TOPICS)}
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no, offset_no ORDER BY batch_no, delivery_id) = 1
), timed AS (
    SELECT *, max(sent_at) OVER (PARTITION BY batch_no, topic, partition_no ORDER BY offset_no) AS latest FROM records
)
SELECT topic, partition_no, offset_no,
       row_number() OVER (ORDER BY batch_no, latest, topic, partition_no, offset_no) AS log_position,
       log_position AS arrival_no, sent_at AS arrived_at, try(decode(value)) AS payload
FROM timed
"""
