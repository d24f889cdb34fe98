SELECT location_key, zone_rows.* FROM zone_rows LEFT JOIN zone_keys USING (location_id)
