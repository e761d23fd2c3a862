WITH r AS (
  SELECT DISTINCT k.person_id, s.campaign FROM {session_facts} s JOIN {client_persons} k USING (user_pseudo_id)
  WHERE s.campaign IS NOT NULL AND s.campaign NOT IN ('', '(not set)', '(direct)', '(organic)', '(referral)')
), n AS (SELECT campaign, count(*) AS persons FROM r GROUP BY campaign)
SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, any_value(na.persons) AS persons_a, any_value(nb.persons) AS persons_b,
       count(*) AS persons_both, count(*) / least(any_value(na.persons), any_value(nb.persons)) AS share_of_smaller
FROM r a JOIN r b ON a.person_id = b.person_id AND a.campaign COLLATE C < b.campaign COLLATE C
JOIN n na ON na.campaign = a.campaign JOIN n nb ON nb.campaign = b.campaign
GROUP BY a.campaign, b.campaign
