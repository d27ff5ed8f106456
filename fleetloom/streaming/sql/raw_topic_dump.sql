SELECT topic, unnest(string_split(payload, chr(10))) AS line FROM judged_deliveries
