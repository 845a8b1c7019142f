SELECT * EXCLUDE (arrived_at, window_end) FROM ${decoded_events}
