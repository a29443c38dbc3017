-- Membership of each holdout, from a hash of seed and applicant.
-- uses: labelled_applications
SELECT *,
    ('0x' || md5('42:' || uid)[:8])::BIGINT / 2 ** 32 < 0.3 AS holdout_30_seed_42,
    ('0x' || md5('42:' || uid)[:8])::BIGINT / 2 ** 32 < 0.2 AS holdout_20_seed_42,
    ('0x' || md5('7:' || uid)[:8])::BIGINT / 2 ** 32 < 0.2 AS holdout_20_seed_7
FROM labelled_applications
