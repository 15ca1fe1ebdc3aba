"""Declared schemas of the input tables; nothing is inferred at read time."""

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PARAM_VALUE = _struct(("string_value", _S), ("int_value", _L), ("float_value", _D), ("double_value", _D))
EVENT_PARAM = _struct(("key", _S), ("value", PARAM_VALUE))

WEB_EVENTS = _struct(
    ("event_date", _S),
    ("event_timestamp", _L),
    ("event_name", _S),
    ("event_params", T.ArrayType(EVENT_PARAM, True)),
    ("user_pseudo_id", _S),
    ("user_id", _S),
    ("event_value_in_usd", _D),
    ("ecommerce", _struct(("transaction_id", _S), ("purchase_revenue_in_usd", _D), ("total_item_quantity", _L))),
    ("device", _struct(("category", _S), ("operating_system", _S),
                       ("web_info", _struct(("browser", _S), ("hostname", _S))))),
    ("geo", _struct(("continent", _S), ("country", _S), ("region", _S), ("city", _S))),
    ("traffic_source", _struct(("name", _S), ("medium", _S), ("source", _S))),
    ("collected_traffic_source", _struct(
        ("manual_campaign_id", _S), ("manual_campaign_name", _S), ("manual_source", _S),
        ("manual_medium", _S), ("manual_term", _S), ("manual_content", _S), ("gclid", _S))),
    ("session_traffic_source_last_click", _struct(("manual_campaign", _struct(
        ("campaign_name", _S), ("source", _S), ("medium", _S), ("term", _S), ("content", _S))))),
    ("event_bundle_sequence_id", _L),
    ("batch_event_index", _L),
)

RESERVATIONS = _struct(
    ("resid", _L), ("orderid", _L), ("confid", _S), ("status", _S), ("propertycode", _S),
    ("prop_id", _S), ("compid", _L), ("promocode", _S), ("arrivaldate", _TS), ("departuredate", _TS),
    ("rate_amount", _D), ("currency", _S), ("created_at", _TS), ("updated_at", _TS),
)

BOOKING_ORDERS = _struct(("orderid", _L), ("created_at", _TS), ("channel", _S), ("total_amount", _D),
                         ("currency", _S))

ORDER_ADDRESSES = _struct(("addrid", _L), ("orderidentity", _L), ("addresstype", _S), ("firstname", _S),
                          ("lastname", _S), ("email", _S), ("country", _S))

COLLECTIONS = _struct(("colid", _L), ("confid", _S), ("status", _S), ("amount", _D), ("collected_at", _TS))

HOTEL_CHAINS = _struct(("code", _S), ("parent", _S), ("chain_name", _S))

ITEM = _struct(("item_id", _S), ("item_name", _S), ("item_category", _S), ("price_in_usd", _D), ("quantity", _L))

EVENT_ITEMS = _struct(
    ("hitid", _L), ("event_date", _S), ("event_timestamp", _L), ("event_name", _S), ("user_pseudo_id", _S),
    ("ga_session_id", _L), ("transaction_id", _S), ("items", T.ArrayType(ITEM, True)),
)

FX_RATES = _struct(("rateid", _L), ("rate_date", T.DateType()), ("currency", _S), ("usd_per_unit", _D))

TABLES = {
    "web_events": WEB_EVENTS,
    "reservations": RESERVATIONS,
    "booking_orders": BOOKING_ORDERS,
    "orderaddresses": ORDER_ADDRESSES,
    "collections": COLLECTIONS,
    "hotel_chains": HOTEL_CHAINS,
    "event_items": EVENT_ITEMS,
    "fx_rates": FX_RATES,
}
