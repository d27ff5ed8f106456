SELECT *, (msg_partition, msg_offset) AS seq FROM record_messages WHERE topic = 'breadcrumb_data'
