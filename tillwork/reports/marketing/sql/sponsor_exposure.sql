SELECT date_trunc('month', starts_at)::DATE AS month, channel, upper(rtrim(sponsor.brand, ' ')) AS brand,
       count(DISTINCT (product_id, slot_no)) AS slots,
       sum(coalesce(sponsor.mentions, 0))::BIGINT AS mentions, sum(coalesce(sponsor.sold, 0))::BIGINT AS sold,
       sum(coalesce(sponsor.views, 0))::BIGINT AS views, sum(coalesce(sponsor.airtime, 0))::BIGINT AS airtime
FROM (SELECT *, unnest(sponsors) AS sponsor FROM slots WHERE starts_at IS NOT NULL)
GROUP BY ALL
