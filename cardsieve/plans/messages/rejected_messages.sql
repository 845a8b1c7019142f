SELECT msg_offset, arrived_at, bad_fields FROM ${validated_events} WHERE bad_fields IS NOT NULL
