"""Schemas of the landed documents, as read by ``from_json``.

Only the fields the jobs read are listed; unknown fields are ignored. Subtrees
that are carried through untouched are typed ``string`` so that their JSON text
is kept.
"""

NODE = "struct<id:string,display_name:string>"
TOPIC = (
    "struct<id:string,display_name:string,score:double,count:int,value:double,"
    f"domain:{NODE},field:{NODE},subfield:{NODE}>"
)

# A landed catalogue result page; each result stays JSON text.
PAGE = "struct<meta:struct<next_cursor:string>,results:array<string>,_corrupt_record:string>"

VENUE_STUB = (
    "struct<id:string,display_name:string,type:string,issn_l:string,issn:array<string>,"
    "is_oa:boolean,is_in_doaj:boolean,is_core:boolean,host_organization:string,"
    "host_organization_name:string>"
)

AUTHORSHIP = (
    "struct<author:struct<id:string,display_name:string,orcid:string>,author_position:string,"
    "is_corresponding:boolean,raw_author_name:string,countries:string,"
    "raw_affiliation_strings:string,affiliations:string,institutions:string>"
)

WORK = (
    "struct<id:string,doi:string,title:string,display_name:string,language:string,type:string,"
    "publication_year:int,publication_date:string,updated_date:string,"
    "cited_by_count:int,referenced_works_count:int,is_retracted:boolean,"
    "abstract_inverted_index:map<string,array<int>>,"
    "biblio:struct<volume:string,issue:string,first_page:string,last_page:string>,"
    "open_access:struct<is_oa:boolean>,"
    "referenced_works:array<string>,related_works:array<string>,counts_by_year:string,"
    f"primary_location:struct<source:{VENUE_STUB}>,"
    f"authorships:array<{AUTHORSHIP}>,"
    "keywords:array<struct<id:string,display_name:string,score:double>>,"
    f"primary_topic:{TOPIC},topics:array<{TOPIC}>>"
)

SUMMARY_STATS = "struct<h_index:int,i10_index:int,`2yr_mean_citedness`:double>"

AUTHOR_DETAIL = (
    "struct<id:string,display_name:string,full_name:string,orcid:string,ids:struct<orcid:string>,"
    f"works_count:int,cited_by_count:int,summary_stats:{SUMMARY_STATS},"
    "raw_author_names:array<string>,display_name_alternatives:string,affiliations:string,"
    "last_known_institutions:string,topics:string,topic_share:string,x_concepts:string,"
    "counts_by_year:string,works_api_url:string,created_date:string,updated_date:string,"
    "_corrupt_record:string>"
)

VENUE_DETAIL = (
    "struct<id:string,display_name:string,type:string,issn_l:string,issn:array<string>,"
    "host_organization:string,host_organization_name:string,host_organization_lineage:string,"
    "homepage_url:string,country_code:string,works_count:int,oa_works_count:int,cited_by_count:int,"
    f"summary_stats:{SUMMARY_STATS},is_oa:boolean,is_in_doaj:boolean,is_core:boolean,"
    "first_publication_year:int,last_publication_year:int,counts_by_year:string,"
    f"topics:array<{TOPIC}>,topic_share:array<{TOPIC}>,"
    "works_api_url:string,created_date:string,updated_date:string,_corrupt_record:string>"
)

DATE_PARTS = "struct<`date-parts`:array<array<int>>>"

# Registry work and agency answers share one envelope; ``title`` is a list or a
# plain string, so it is read as a variant; ``published`` and ``issued`` stay text
# so that an empty object can be told apart from a missing one.
REGISTRY = (
    "struct<message:struct<DOI:string,URL:string,title:variant,type:string,page:string,"
    "publisher:string,`publisher-location`:string,member:string,prefix:string,"
    "`container-title`:array<string>,ISSN:array<string>,ISBN:array<string>,"
    "published:string,issued:string,"
    "author:array<struct<given:string,family:string,name:string>>,"
    "license:array<struct<URL:string>>,link:array<struct<URL:string>>,"
    "`reference-count`:int,`references-count`:int,`is-referenced-by-count`:int,"
    "deposited:struct<`date-time`:string>,indexed:struct<`date-time`:string>,"
    "agency:struct<id:string>>,_corrupt_record:string>"
)

CORRUPT = {"columnNameOfCorruptRecord": "_corrupt_record"}
