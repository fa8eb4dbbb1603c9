SELECT topic_partition, msg_offset, amount, is_high_value FROM valid_records
