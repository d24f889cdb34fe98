FROM waiting_zones
