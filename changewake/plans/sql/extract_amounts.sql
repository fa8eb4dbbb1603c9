SELECT topic_partition, msg_offset, amount_text, amount FROM valid_records
