SELECT resume_token, operation_type, op FROM feed_envelopes
