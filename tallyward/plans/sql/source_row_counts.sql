-- uses: load_raw_feeds
SELECT tbl, row_count FROM load_raw_feeds
