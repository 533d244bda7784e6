SELECT strategy, string_agg(action_text, '; ' ORDER BY action_no) AS actions
FROM playbook_actions
GROUP BY strategy
