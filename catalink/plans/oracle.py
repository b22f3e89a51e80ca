"""Reference SQL (DuckDB dialect) stating what some jobs return, over the
feed and catalog tables registered as views under their names. Tests compare
the jobs with these statements."""

SUPPLIER_COUNTS_CITY = """
select c.id, c.name, c.state_code, c.country_code, coalesce(n.cnt, 0)::bigint as supplier_count
from catalog_cities c
left join (select master_city_id, count(*) cnt from catalog_city_links group by 1) n
  on n.master_city_id = c.id
"""

SUPPLIER_COUNTS_HOTEL = """
select h.id, h.name, h.latitude, h.longitude, h.country_code, h.stars, h.hotel_type,
       coalesce(n.cnt, 0)::bigint as supplier_count
from catalog_hotels h
left join (select master_hotel_id, count(*) cnt from catalog_hotel_links group by 1) n
  on n.master_hotel_id = h.id
"""

DUPLICATE_CITIES = f"select * from ({SUPPLIER_COUNTS_CITY}) where supplier_count > 1"
DUPLICATE_HOTELS = f"select * from ({SUPPLIER_COUNTS_HOTEL}) where supplier_count > 1"
LIST_CITIES_COUNTRY = f"select * from ({SUPPLIER_COUNTS_CITY}) where country_code = 'US'"

CATALOG_STATS = """
select (select count(*) from catalog_cities) as master_cities,
       (select count(*) from catalog_hotels) as master_hotels,
       (select count(*) from catalog_city_links) as supplier_cities,
       (select count(*) from catalog_hotel_links) as supplier_hotels
"""

REDELIVERED_MESSAGES = """
select 'city' as entity, msg_seq, count(*) as copies, min(file_id) as file_id
from city_feed_raw group by msg_seq having count(*) > 1
union all
select 'hotel', msg_seq, count(*), min(file_id)
from hotel_feed_raw group by msg_seq having count(*) > 1
"""

SQL = {
    "supplier_counts_city": SUPPLIER_COUNTS_CITY,
    "supplier_counts_hotel": SUPPLIER_COUNTS_HOTEL,
    "duplicate_cities": DUPLICATE_CITIES,
    "duplicate_hotels": DUPLICATE_HOTELS,
    "list_cities_country": LIST_CITIES_COUNTRY,
    "catalog_stats": CATALOG_STATS,
    "redelivered_messages": REDELIVERED_MESSAGES,
}
