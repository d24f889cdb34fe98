SELECT * EXCLUDE (feed) FROM bronze_of_all_feeds WHERE feed = 'text'
