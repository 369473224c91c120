SELECT src_file, src_line, user_id, movie_id, "timestamp", watermark FROM feed_marked WHERE late
