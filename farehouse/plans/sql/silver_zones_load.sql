FROM zone_rows
