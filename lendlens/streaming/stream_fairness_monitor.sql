SELECT decided_at::DATE AS decision_date, count(*) AS n, count(*) - count(score) AS n_unscored,
       avg(score) AS mean_score, avg((score >= 0.26)::INT) AS decline_rate,
       avg((score >= 0.26)::INT) FILTER (sex = 1) AS male_rate,
       avg((score >= 0.26)::INT) FILTER (sex = 2) AS female_rate, male_rate - female_rate AS parity_gap
FROM (
    SELECT DISTINCT *, if(isfinite(champion_pd) AND champion_pd BETWEEN 0 AND 1, champion_pd, NULL) AS score
    FROM credit_decisions
)
GROUP BY decision_date
