"""Reports over silver trips and the star schema.

`trips` is the silver table or any DataFrame with its columns and one row per trip; `zones` has one row per zone
id, as returned by `silver.current_zones`. Reports aggregate by zone id first, then join the zone names.
"""
