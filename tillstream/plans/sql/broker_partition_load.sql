SELECT topic, partition_id, count(*) AS record_count,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       max(batch_records) AS peak_batch_records,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM (SELECT *, count(*) OVER (PARTITION BY topic, partition_id,
                                            epoch_us(appended_at) // 10000000) AS batch_records
      FROM topic_records)
GROUP BY topic, partition_id
