-- Per snapshot day: rows, members, repeated rows, null types, unknown names, key mismatches.
select "date",
  count(*) as "rows",
  count(distinct customer_id) as members,
  count(*) - (select count(*) from (select distinct * from member_snapshot x where x."date" is not distinct from s."date")) as repeated_rows,
  count(*) filter (where type is null) as null_type,
  count(*) filter (where product_name is not null and not (contains(product_name, '1 Năm')
      or contains(product_name, '1 Tháng') or contains(product_name, '3 Tháng')
      or contains(product_name, '6 Tháng'))) as unknown_package,
  count(*) filter (where iosyearweek is distinct from
      cast(isoyear("date") as varchar) || '-' || cast(week("date") as varchar)) as week_mismatch
from member_snapshot s
group by "date"
