-- uses: feed_tables
SELECT * FROM feeds
