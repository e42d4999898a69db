SELECT row_id, if(5 * ('0x' || left(md5('42:split:' || row_id), 8))::bigint < 2 ** 32, 'test', 'train') AS split,
    dataset, log_s
FROM descriptors
WHERE isfinite(COLUMNS(* EXCLUDE (row_id, dataset, structure_id, baseline_log_s, isotope_share)))
