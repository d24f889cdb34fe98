SELECT zones.*, location_key FROM zones JOIN zone_keys USING (location_id)
