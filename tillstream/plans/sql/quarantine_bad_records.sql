SELECT topic, partition_id, record_offset, event_id, reasons FROM {{validated}} WHERE reasons <> ''
